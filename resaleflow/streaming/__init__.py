"""Structured Streaming jobs over export files as they arrive."""
