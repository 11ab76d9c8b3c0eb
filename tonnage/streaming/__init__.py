"""Structured Streaming jobs that keep latest revisions and the county summary current."""
