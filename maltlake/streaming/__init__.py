"""Structured Streaming versions of the cleaning and counting jobs."""
