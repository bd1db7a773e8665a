"""Structured Streaming jobs over message topics, with checkpoints."""
