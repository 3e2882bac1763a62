"""Structured Streaming jobs over order, item and review rows arriving as files."""
