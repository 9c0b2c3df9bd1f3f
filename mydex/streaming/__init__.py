"""Structured Streaming jobs over arriving submissions."""
