"""Structured Streaming jobs: cleaning events as they land and scoring requests as they arrive."""
