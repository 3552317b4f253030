"""Structured Streaming jobs over arriving chat messages."""
