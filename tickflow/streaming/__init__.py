"""Structured Streaming jobs: landing, delivery, deduplication and live state."""
