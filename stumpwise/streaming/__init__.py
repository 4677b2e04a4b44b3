"""Structured Streaming jobs that keep results current as lines arrive."""
