"""Structured Streaming jobs that keep trusted and curated tables current."""
