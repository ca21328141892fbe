"""Structured Streaming jobs: incremental ingest and result tables that stay
current while rows arrive late, resent or replaced."""
