"""Daily, monthly and yearly metrics on the extract in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillbook.analytics import revenue
from tillbook.cleaning.queries import clean_bookings, clean_purchases, clean_sales
from tillbook.functions.dates import truncate_to_month
from tillbook.functions.nulls import sum_or_zero
from tillbook.sources.scratch import materialize
from tillbook.warehouse.star import build_calendar_dimension


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct purchase dates with their year, quarter, month and weekday."""
    return build_calendar_dimension(clean_bookings(spark, data_dir))


def total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total units purchased, net of returns."""
    return clean_purchases(spark, data_dir).agg(
        sum_or_zero("quantity").alias("quantity")
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, total units and distinct customer count for each month."""
    return (
        clean_purchases(spark, data_dir)
        .groupBy(truncate_to_month("invoice_date").alias("invoice_month"))
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            count_distinct("customer_id").alias("active_customers"),
        )
    )


def revenue_by_month_and_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Pivot total revenue by month and year, filling empty cells with 0.

    Unless `years` are given, every year with a sale gets its own column.
    """
    sales_by_day = clean_sales(spark, data_dir).groupBy("invoice_date")
    daily_revenue = materialize(
        sales_by_day.agg(F.sum("line_total").alias("line_total"))
    )
    if years is None:
        years = sorted(
            year
            for (year,) in daily_revenue.select(F.year("invoice_date"))
            .distinct()
            .collect()
        )
    return revenue.pivot_by_year(daily_revenue, years)


def _load_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(clean_sales(spark, data_dir))


def months_with_year_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with the total for each month's year."""
    return revenue.with_year_total(_load_monthly_revenue(spark, data_dir))


def year_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with a year-to-date running total."""
    ytd_window = (
        Window.partitionBy("year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _load_monthly_revenue(spark, data_dir).withColumn(
        "year_to_date", F.sum("line_total").over(ytd_window)
    )


def months_against_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with the maximum and total across all months."""
    global_window = Window.partitionBy()
    return _load_monthly_revenue(spark, data_dir).withColumns(
        {
            "best_month": F.max("line_total").over(global_window),
            "all_time": F.sum("line_total").over(global_window),
        }
    )
