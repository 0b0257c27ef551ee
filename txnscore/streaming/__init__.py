"""Structured Streaming jobs that survive a stop and restart through checkpoints."""
