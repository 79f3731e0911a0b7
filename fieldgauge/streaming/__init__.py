"""Restartable Structured Streaming jobs that keep stored profiles up to date."""
