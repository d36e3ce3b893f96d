"""Structured Streaming jobs over arriving demographic report files."""
