"""Structured Streaming versions of the catalogue analyses and of the ingest."""
