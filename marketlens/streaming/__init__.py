"""Structured Streaming ingestion of reviews and check-ins, with exactly-once outputs."""
