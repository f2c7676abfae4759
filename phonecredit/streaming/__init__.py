"""Structured Streaming versions of the ingest, decision and monitoring jobs."""
