"""Structured Streaming jobs over raw uploads."""
