"""Structured Streaming jobs that incrementally update tables as mail arrives."""
