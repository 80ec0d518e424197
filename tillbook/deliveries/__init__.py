"""Parsing, validation and loading of the four CSV files a source system delivers each day.

The package operates on *records*: rows of `row_no`, `header_text` and `record_text`. They are read
either from files (`sources.csv_files.read_records`) or from an *archive* table, which adds
`run_date` and `file_name` columns to hold deliveries for multiple dates.
"""
