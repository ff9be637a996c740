"""Batch jobs that read a source, track the outcome of every line and write the results."""
