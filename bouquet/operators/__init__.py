"""Reusable table operators: ordered sequences per key, global ranks and tiles, sinks."""
