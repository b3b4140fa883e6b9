"""Structured Streaming jobs that keep slot tables current as inputs arrive."""
