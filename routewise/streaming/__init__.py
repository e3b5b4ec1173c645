"""Structured Streaming jobs: the strict four-sink job, the total micro-batch
job, resuming from committed offsets and streaming route counts."""
