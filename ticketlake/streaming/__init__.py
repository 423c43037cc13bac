"""Structured Streaming jobs over the landed version history."""
