"""Structured Streaming jobs that keep result tables current as rows arrive."""
