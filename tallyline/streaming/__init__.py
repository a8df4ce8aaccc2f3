"""Structured Streaming jobs over interval records and export files."""
