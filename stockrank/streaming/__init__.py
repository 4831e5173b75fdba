"""Structured Streaming versions of the ingestion, current-state and report jobs."""
