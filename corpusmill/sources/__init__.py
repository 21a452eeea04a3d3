"""Input tables, JSONL scans and output sinks."""
