"""Parquet sinks with atomic commits and idempotent batch writes."""
