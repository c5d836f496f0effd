"""Structured Streaming jobs for continuous ingestion."""
