"""Structured Streaming jobs that update tables as order files arrive."""
