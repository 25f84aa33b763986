"""Structured Streaming jobs that process files as they land."""
