"""Structured Streaming jobs that keep order features current as rows arrive."""
