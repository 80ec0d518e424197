"""Clean the raw extract into two dimension tables and two fact tables."""
