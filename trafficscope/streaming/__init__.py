"""Structured Streaming jobs: scoring, training and running counts."""
