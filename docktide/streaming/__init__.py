"""Structured Streaming jobs that process incoming trip files."""
