"""Data sources and sinks: Parquet sources, CSV files and stored tables."""
