"""Structured Streaming jobs: topic to stage, stage to vault, and running counts."""
