"""Readers and writers: declared-schema scans, CSV and Parquet sinks."""
