"""Structured Streaming jobs that keep grams, scores and rate tables current."""
