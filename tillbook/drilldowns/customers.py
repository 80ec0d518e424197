"""Customer and purchase drill-downs on the extract in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from tillbook.analytics import customers
from tillbook.analytics.retention import first_purchases
from tillbook.cleaning.queries import (
    clean_bookings,
    clean_customers,
    clean_purchases,
    clean_sales,
)
from tillbook.cleaning.sales import with_cent_price
from tillbook.functions.dates import truncate_to_month
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name
from tillbook.sources.tables import read_table


def wholesalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose type is exactly 'wholesaler'."""
    return clean_customers(spark, data_dir).filter(col("customer_type") == "wholesaler")


def customer_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per customer id, both in total and with a non-null customer type."""
    return (
        read_table(spark, data_dir, "raw_customers")
        .groupBy("customer_id")
        .agg(
            count("*").alias("listings"), count("customer_type").alias("typed_listings")
        )
    )


def customers_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the customer dimension who have no purchases."""
    known_customers = clean_customers(spark, data_dir).filter(
        col("customer_id").isNotNull()
    )
    buyers = clean_bookings(spark, data_dir).select("customer_id").distinct()
    return known_customers.join(buyers, "customer_id", "left_anti")


def invoices_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct invoices booked to each customer."""
    invoice_count = count_distinct("invoice_id").alias("invoice_count")
    return clean_bookings(spark, data_dir).groupBy("customer_id").agg(invoice_count)


def mid_sized_buyers(spark: SparkSession, data_dir: str, **bounds) -> DataFrame:
    """Return the customers eligible for the average check ranking."""
    return customers.filter_customers_by_units(clean_sales(spark, data_dir), **bounds)


def big_spenders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return customers above the spend threshold, with their spend at prices rounded to cents."""
    return customers.get_high_spend_customers(
        with_cent_price(clean_sales(spark, data_dir)), **options
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase date and cohort month."""
    first_purchase_dates = first_purchases(clean_bookings(spark, data_dir))
    return first_purchase_dates.withColumn(
        "cohort_month", truncate_to_month("first_purchase")
    )


def purchases_with_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's first purchase date to each booked line.

    Uses a lookup join, as a window by customer would sort the largest wholesaler's rows in one task.
    """
    bookings = clean_bookings(spark, data_dir)
    return join_dimension(bookings, first_purchases(bookings), "customer_id")


def purchases_of_month(
    spark: SparkSession, data_dir: str, month: date = date(2015, 12, 1)
) -> DataFrame:
    """Return the cleaned purchases for one calendar month."""
    return customers.purchases_in_month(
        read_table(spark, data_dir, "raw_purchases"), month
    )


def wholesale_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned purchases made by wholesalers."""
    purchases = clean_purchases(spark, data_dir)
    return join_dimension(
        purchases, wholesalers(spark, data_dir), "customer_id", "inner"
    )


def purchases_of_unlisted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned purchases with no match in the customer dimension."""
    purchases = clean_purchases(spark, data_dir)
    return join_dimension(
        purchases, clean_customers(spark, data_dir), "customer_id", "left_anti"
    )


def purchases_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw purchase row with its `direction`. A null quantity counts as a purchase."""
    direction = when(col("quantity") < 0, "return").otherwise("purchase")
    return read_table(spark, data_dir, "raw_purchases").withColumn(
        "direction", direction
    )


def purchase_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase rows ever received; `load_at` is null for rows from the extract."""
    return union_by_name(
        read_table(spark, data_dir, name)
        for name in ("raw_purchases", "purchase_loads")
    )
