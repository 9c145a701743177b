"""Structured Streaming jobs: continuous landing and a running quality profile."""
