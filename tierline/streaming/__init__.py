"""Structured Streaming jobs that reuse the batch operators, with checkpointed state and exactly-once outputs."""
