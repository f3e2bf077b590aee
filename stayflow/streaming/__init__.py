"""Structured Streaming jobs: request answering and first-day vital signs."""
