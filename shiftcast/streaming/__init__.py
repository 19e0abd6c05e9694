"""Structured Streaming loaders and continuously maintained tables."""
