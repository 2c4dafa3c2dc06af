"""Structured Streaming jobs: continuous flattening and the scheduled incremental load."""
