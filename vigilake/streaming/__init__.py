"""Structured Streaming jobs, all resumable from their checkpoints."""
