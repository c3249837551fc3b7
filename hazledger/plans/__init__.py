"""Batch jobs that write tables: full refresh, incremental updates, log archiving and exports."""
