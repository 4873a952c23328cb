"""Structured Streaming ingestion of delivery export files."""
