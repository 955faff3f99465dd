"""Structured Streaming feeds over raw files landing in a folder."""
