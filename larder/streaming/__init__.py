"""Incremental jobs on Structured Streaming: landing and the current-position snapshot."""
