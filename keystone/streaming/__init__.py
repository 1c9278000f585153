"""Structured Streaming jobs whose results are merged into keyed tables."""
