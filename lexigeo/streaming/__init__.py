"""Structured Streaming jobs: ingest into committed batch tables, windowed counts, producer."""
