"""Structured Streaming jobs that update tables incrementally, with one commit per micro-batch."""
