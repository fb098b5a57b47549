"""Structured Streaming jobs for cost and rating releases that arrive over time."""
