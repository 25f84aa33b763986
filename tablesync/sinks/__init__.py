"""Sinks for job output: destination tables and the shared working directory."""
