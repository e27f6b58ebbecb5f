"""Structured Streaming jobs: continuous staging, running counts and the change-feed merge."""
