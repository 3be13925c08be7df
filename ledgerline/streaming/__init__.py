"""Structured Streaming jobs over delivered order files."""
