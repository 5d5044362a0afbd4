"""Structured Streaming jobs over ride topics and incoming files."""
