"""Structured Streaming jobs that update reports incrementally as feed data arrives."""
