"""Structured Streaming jobs.

Each job provides a ``start`` function that returns the running query and a ``read`` function that
returns its output so far. Checkpoints are stored under the job's output folder, so restarting a
job with the same folder resumes where it left off.
"""
