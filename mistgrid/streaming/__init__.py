"""Structured Streaming versions of the ingest and upload jobs."""
