"""Approximate queries on the extract in a data directory. Options are passed to the estimator."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.queries import clean_products, rolled_up_invoices
from tillbook.estimates import sketches
from tillbook.sources.scratch import create_scratch_dir
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_table


def approx_active_customers(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category by month, year and all time from stored sketches."""
    purchases = read_table(spark, data_dir, "raw_purchases")
    monthly_sketches = sketches.customer_sketches(
        purchases, clean_products(spark, data_dir)
    )
    store = TableStore(spark, sketch_dir or create_scratch_dir(spark, "sketches"))
    stored_sketches = store.replace("customer_sketches", monthly_sketches)
    store.commit()
    return sketches.active_customers(stored_sketches)


def approx_month_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of months, estimate how many customers made a purchase in both."""
    return sketches.estimate_month_overlap(read_table(spark, data_dir, "raw_purchases"))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the most frequent products in each month's purchase lines."""
    return sketches.estimate_frequent_products(
        read_table(spark, data_dir, "raw_purchases"), **options
    )


def approx_revenue_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the median and upper percentiles of invoice line totals in each category."""
    lines = rolled_up_invoices(spark, data_dir)
    return sketches.estimate_line_value_percentiles(
        lines, clean_products(spark, data_dir), **options
    )
