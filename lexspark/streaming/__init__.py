"""Structured Streaming jobs over the lookup request feed."""
