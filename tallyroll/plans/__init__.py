"""Batch jobs that read input, apply operators, and validate and commit the output."""
