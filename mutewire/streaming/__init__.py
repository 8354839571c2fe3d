"""Structured Streaming jobs: rule tables kept current, continuous moderation, live counts."""
