"""Scheduled batch jobs: the daily ETL, the analyst batch and the SQL table load."""
