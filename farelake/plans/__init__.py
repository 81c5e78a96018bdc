"""Scheduled multi-step pipelines that write multiple outputs."""
