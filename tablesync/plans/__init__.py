"""Resumable jobs that read a source, write its tables and then checkpoint their position."""
