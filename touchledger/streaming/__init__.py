"""Structured Streaming versions of the cleaning and matching jobs."""
