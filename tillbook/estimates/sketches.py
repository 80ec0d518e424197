"""Distinct counts, overlaps, percentiles and frequent products from Spark's built-in sketches.

Each task aggregates its rows into one small sketch per group, so only the sketches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.nulls import all_not_null
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import materialize

# 2^14 registers or samples per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14

# A scale-4 decimal below this has at most 15 digits, so it round-trips through a double exactly.
_DOUBLE_PRECISION_LIMIT = 10**11


def _with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    return join_dimension(df, products.select("product_id", "category"), "product_id")


def _get_customer_visits(purchases: DataFrame) -> DataFrame:
    valid_purchases = purchases.filter(all_not_null(["customer_id", "invoice_date"]))
    return valid_purchases.withColumn("month", truncate_to_month("invoice_date"))


def customer_sketches(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of customer ids (up to about 16 KB) per category and month."""
    return (
        _with_category(_get_customer_visits(purchases), products)
        .groupBy("category", "month")
        .agg(hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers per category by month, year and 'all'."""
    time_spans = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        sketches.withColumn("time_span", explode(time_spans))
        .groupBy("category", "time_span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate"))
    )


def estimate_month_overlap(purchases: DataFrame) -> DataFrame:
    """Estimate customer counts and overlap for each pair of active months using theta sketches."""
    monthly_sketches = materialize(
        _get_customer_visits(purchases)
        .groupBy("month")
        .agg(theta_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )
    later_months_window = Window.orderBy(desc("month_a")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_a = theta_sketch_estimate("sketch_a")
    count_b = theta_sketch_estimate("sketch_b")
    overlap_count = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        monthly_sketches.toDF("month_a", "sketch_a")
        .withColumn("later_months", collect_list("month_a").over(later_months_window))
        .withColumn("month_b", explode("later_months"))
        .join(monthly_sketches.toDF("month_b", "sketch_b"), "month_b")
        .select(
            "month_a",
            "month_b",
            count_a.alias("customers_a"),
            count_b.alias("customers_b"),
            least(count_a, count_b, overlap_count).alias("customers_both"),
        )
    )


def estimate_frequent_products(
    purchases: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Estimate which products account for at least `min_share` of a month's rows.

    The error in `row_estimate` is at most `tolerance` of the month's rows. There are no false
    negatives, and no product with a share below `min_share - 2 * tolerance` is reported.
    """
    threshold = min_share - tolerance
    # The sketch's error is at most 3.5 / max_items_tracked of the total row count.
    max_items_tracked = lit(math.ceil(4 / tolerance))
    top_products = call_function(
        "approx_top_k", "product_id", lit(math.ceil(2 / threshold)), max_items_tracked
    )
    return (
        purchases.filter(all_not_null(["product_id", "invoice_date"]))
        .groupBy(truncate_to_month("invoice_date").alias("invoice_month"))
        .agg(count("*").alias("month_rows"), top_products.alias("leaders"))
        .select("*", inline("leaders").alias("product_id", "row_estimate"))
        .filter(col("row_estimate") >= threshold * col("month_rows"))
        .select("invoice_month", "product_id", "month_rows", "row_estimate")
    )


def estimate_line_value_percentiles(
    lines: DataFrame, products: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles per category; each is an actual line total within 0.1% rank error."""
    lines = _with_category(lines, products)
    percentiles = percentile_approx(
        "line_total", [percent / 100 for percent in percents], 2000
    )
    estimates = materialize(
        lines.groupBy("category")
        .agg(count("*").alias("line_count"), percentiles.alias("values"))
        .select("*", explode(map_from_arrays(lit(list(percents)), "values")))
        .select("category", "key", "line_count", "value")
        .toDF("category", "pct", "line_count", "line_total")
    )
    exceeds_precision = F.abs("line_total") >= _DOUBLE_PRECISION_LIMIT
    if estimates.filter(exceeds_precision).isEmpty():
        return estimates

    # The sketch stores doubles, so join large estimates back to the lines to recover exact amounts.
    join_key = struct("category", col("line_total").cast("double").alias("amount"))
    exact_totals = (
        lines.filter(exceeds_precision)
        .groupBy(join_key.alias("blurred"))
        .min("line_total")
    )
    return (
        estimates.withColumn("blurred", join_key)
        .join(exact_totals.toDF("blurred", "original"), "blurred", "left")
        .withColumn("line_total", coalesce("original", "line_total"))
        .select(estimates.columns)
    )
