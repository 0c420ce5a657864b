"""Batch jobs that write tables: the hourly insert, the daily ingest and transform, and table maintenance."""
