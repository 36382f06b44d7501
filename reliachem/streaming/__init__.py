"""Incremental jobs over arriving rows (Structured Streaming)."""
