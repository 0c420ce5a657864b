"""Structured Streaming jobs that continuously update the warehouse.

Rows can arrive weeks late and duplicates at any time, so no watermark could safely evict state. State is
therefore stored in day-partitioned tables, and each micro-batch reads only the partitions it touches. Each job is returned
as a ``DataStreamWriter`` with its checkpoint location set; the caller chooses the trigger and starts the query.
"""
