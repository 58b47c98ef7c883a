"""Structured Streaming versions of the report jobs."""
