"""Data sources and sinks: Parquet folders, a JDBC database, CSV landing folders and warehouse tables."""
