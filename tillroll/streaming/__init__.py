"""Structured Streaming versions of the ingestion, gold and routing jobs."""
