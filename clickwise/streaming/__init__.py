"""Streaming jobs over landing impression files."""
