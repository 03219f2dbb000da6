"""Structured Streaming jobs that update tables incrementally and restart without losing or duplicating input."""
