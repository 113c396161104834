"""Structured Streaming forms of the daily ingestion and of the running counts."""
