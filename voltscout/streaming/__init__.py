"""Structured Streaming jobs.

Each job returns a stream writer without a trigger, so the caller decides whether it runs indefinitely
or stops after processing the available data. Checkpoints are stored alongside the outputs, and every
write is idempotent per batch ID, so restarting a job neither loses nor duplicates data.
"""
