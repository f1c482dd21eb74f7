"""Structured Streaming jobs.

Each job tracks its progress in a ``checkpoint`` directory on shared storage and resumes from it
without losing or duplicating input. By default a job processes the available input and exits;
with ``every`` it keeps running and polls for new input at that interval, in seconds.
"""
