"""Structured Streaming jobs: incremental order and file ingest in arrival order, and a
continuously maintained batch status. Progress lives in checkpoint folders, so a stopped
job restarts where it left off."""
