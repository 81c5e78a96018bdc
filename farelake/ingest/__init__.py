"""Ingest raw snapshot documents and CSV files into clean, typed flight rows."""
