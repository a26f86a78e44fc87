"""Structured Streaming jobs that keep a dataset's tables up to date."""
