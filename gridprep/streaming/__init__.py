"""Structured Streaming jobs that process files as they arrive."""
