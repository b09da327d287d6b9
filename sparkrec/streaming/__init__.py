"""Structured Streaming jobs: proximity alerts and keyed upserts."""
