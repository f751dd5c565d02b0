"""Readers and writers: parquet tables, the message log, message files and points CSV."""
