"""Structured Streaming jobs that incrementally update tables as sheets and ledger rows arrive.

Each job takes streaming DataFrames and an output folder, checkpoints there and returns the
started query. When restarted on the same folder, it resumes with exactly-once semantics.
"""
