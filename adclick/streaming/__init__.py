"""Structured Streaming jobs that process incoming log files."""
