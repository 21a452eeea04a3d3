"""Incremental ingest and dedup with Structured Streaming."""
