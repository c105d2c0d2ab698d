"""Structured Streaming jobs that maintain tables incrementally."""
