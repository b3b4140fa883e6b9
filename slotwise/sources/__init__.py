"""Readers of the landed inputs and of the raw files they come from, plus sinks."""
