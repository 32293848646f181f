"""Structured Streaming versions of the ingest and analytics jobs."""
