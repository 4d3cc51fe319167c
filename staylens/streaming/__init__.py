"""Structured Streaming versions of the cleaning, summary, counting and
scoring jobs."""
