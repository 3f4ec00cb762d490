"""Structured Streaming ingestion of gift lines."""
