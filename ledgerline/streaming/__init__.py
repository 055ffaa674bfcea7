"""Structured Streaming jobs that follow rows as they arrive."""
