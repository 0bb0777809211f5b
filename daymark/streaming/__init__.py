"""Structured Streaming jobs.

Each job has two entry points. One takes a streaming DataFrame from any source and returns a job for the
caller to start with a checkpoint and a trigger. The other, named ``stream_...``, replays a stored table
through it in micro-batches and returns the final result. All writes are labelled by batch and idempotent,
so replaying a batch after a restart neither loses nor duplicates data.
"""
