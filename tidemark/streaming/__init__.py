"""Structured Streaming versions of the layer jobs."""
