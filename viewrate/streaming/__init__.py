"""Structured Streaming jobs over arriving impression log lines."""
