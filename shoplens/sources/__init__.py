"""Readers and writers: raw Parquet tables, CSV exports and table sinks."""
