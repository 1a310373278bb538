"""Ingest source files into tables by full load, incremental per-file load, or merge."""
