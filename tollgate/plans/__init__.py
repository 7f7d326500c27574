"""Batch jobs: the daily pipeline and other jobs that maintain the zones and tables."""
