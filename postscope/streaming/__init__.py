"""Structured Streaming versions of the ingest, count and scoring jobs."""
