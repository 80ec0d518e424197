"""Retail data cleaning, warehousing and sales analytics on Apache Spark."""

__version__ = "0.1.0"
