"""Structured Streaming jobs that process journal records as they arrive."""
