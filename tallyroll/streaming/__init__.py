"""Structured Streaming jobs over the extract and the clean lines."""
