"""Batch jobs that write their results to folders."""
