"""Structured Streaming jobs over the frame and review topics."""
