"""Structured Streaming jobs over arriving page versions."""
