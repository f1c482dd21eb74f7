"""Batch jobs that read a landing area, apply operators and write to a table."""
