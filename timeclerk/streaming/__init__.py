"""Structured Streaming jobs: classify attendance, ingest punches, apply
corrections, and keep counts, alerts and device traffic current."""
