"""Structured Streaming jobs that incrementally update stored tables as feed files arrive."""
