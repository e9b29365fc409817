"""Batch jobs that compose operators and write the results. All are safe to rerun after a failure."""
