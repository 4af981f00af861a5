"""Structured Streaming jobs over arriving monthly arrival files."""
