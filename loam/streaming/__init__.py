"""Structured Streaming jobs that keep derived tables current as sheet rows arrive."""
