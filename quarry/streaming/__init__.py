"""Structured Streaming jobs: files processed as they arrive, with checkpoints."""
