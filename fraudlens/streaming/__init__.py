"""Structured Streaming jobs over landed export files."""
