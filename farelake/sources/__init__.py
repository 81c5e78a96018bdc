"""Readers and writers: input tables, raw files, CSV, JSON and versioned outputs."""
