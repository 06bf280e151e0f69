"""Structured Streaming jobs over the like toggle log."""
