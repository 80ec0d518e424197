"""Data quality checks that return results as DataFrames without modifying any data."""
