"""Structured Streaming jobs that keep lending results current as source rows arrive."""
