"""Streaming jobs that replay previously delivered files."""
