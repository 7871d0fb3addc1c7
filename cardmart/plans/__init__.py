"""Batch jobs that read inputs, apply operators in order and write the results."""
