"""Point-in-time queries: sales as of a load timestamp and dimensions as of a date."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tillbook.functions.dates import truncate_to_month, timestamp_ntz_literal
from tillbook.functions.money import TOTAL_TYPE, sum_money, price_flag, unit_price
from tillbook.functions.nulls import all_not_null
from tillbook.operators.joins import join_dimension, lookup_as_of
from tillbook.operators.rows import deduplicate_keep_last, union_by_name
from tillbook.retail import BOOKED_LINE_KEY, LINE_KEY
from tillbook.sources.scratch import materialize
from tillbook.warehouse.facts import build_invoice_versions


def build_line_updates(
    purchase_loads: DataFrame, invoice_loads: DataFrame
) -> DataFrame:
    """Union all line updates: dates as of `booked_at` and invoice totals as of `charged_at`."""
    purchase_updates = purchase_loads.filter(all_not_null(BOOKED_LINE_KEY)).select(
        *LINE_KEY, col("load_at").alias("booked_at"), "invoice_date"
    )
    invoice_updates = build_invoice_versions(invoice_loads).withColumnRenamed(
        "load_at", "charged_at"
    )
    return union_by_name([purchase_updates, invoice_updates])


def line_states(news: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each line's latest purchase and invoice values. The input may include prior states."""
    latest = news.groupBy(*per, *LINE_KEY).agg(
        F.max(struct("booked_at", "invoice_date")).alias("booked"),
        F.max(struct("charged_at", "quantity", "line_total")).alias("charged"),
    )
    return latest.select(*per, *LINE_KEY, "booked.*", "charged.*")


def is_sale() -> Column:
    """Return whether a line's state has both a purchase and an invoice."""
    return all_not_null(["booked_at", "charged_at"])


def flag_prices_as_of(news: DataFrame, product_loads: DataFrame) -> DataFrame:
    """Validate each sale against both the list price on its sale date and the current one."""
    sales = materialize(
        line_states(news).filter(is_sale()).drop("booked_at", "charged_at")
    )
    join_keys = ["product_id", "invoice_date"]
    price_history = product_loads.select(
        "product_id",
        "load_at",
        "row_no",
        "price",
        to_date("load_at").alias("invoice_date"),
    )
    daily_prices = deduplicate_keep_last(
        price_history, join_keys, ["load_at", "row_no"]
    ).select(*join_keys, "price")
    current_prices = daily_prices.groupBy("product_id").agg(
        max_by("price", "invoice_date").alias("today")
    )
    prices = (
        lookup_as_of(sales, daily_prices, ["product_id"], "invoice_date")
        .withColumnRenamed("price", "list_price")
        .join(current_prices, "product_id", "left")
    )
    return join_dimension(sales, prices, join_keys).select(
        *LINE_KEY,
        "invoice_date",
        unit_price().alias("price"),
        "list_price",
        price_flag("list_price").alias("price_flag"),
        price_flag("today").alias("current_flag"),
    )


def revenue_by_type_as_of(sales: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by customer type on the sale date and current customer type.

    A mart that joins the current dimension attributes all past revenue to the current type.
    """
    join_keys = ["customer_id", "invoice_date"]
    daily_revenue = materialize(
        sales.groupBy(*join_keys).agg(F.sum("line_total").alias("revenue"))
    )
    versions = customer_history.withColumn("invoice_date", to_date("valid_from"))
    latest_type = max_by("customer_type", "valid_from")
    daily_types = versions.groupBy(*join_keys).agg(latest_type.alias("type_at_sale"))
    current_types = versions.groupBy("customer_id").agg(latest_type.alias("type_today"))
    return (
        daily_revenue.join(
            lookup_as_of(daily_revenue, daily_types, ["customer_id"], "invoice_date"),
            join_keys,
        )
        .join(current_types, "customer_id", "left")
        .groupBy(
            truncate_to_month("invoice_date").alias("sale_month"),
            "type_at_sale",
            "type_today",
        )
        .agg(sum_money("revenue").alias("revenue"))
    )


def compute_restatement(
    news: DataFrame,
    period_end: date = date(2016, 2, 1),
    closed_at: datetime = datetime(2016, 2, 2),
) -> DataFrame:
    """Compare daily sales known before `closed_at` to final totals for days before `period_end`."""
    is_on_time = coalesce("booked_at", "charged_at") < timestamp_ntz_literal(closed_at)
    snapshot_flags = when(is_on_time, lit([False, True])).otherwise(lit([True]))
    is_final = col("final")
    amount = col("line_total")
    return (
        line_states(news.withColumn("final", explode(snapshot_flags)), per=["final"])
        .filter(is_sale() & (col("invoice_date") < period_end))
        .groupBy("invoice_date")
        .agg(
            count_if(~is_final).alias("known_sales"),
            count_if(is_final).alias("final_sales"),
            sum_money(when(~is_final, amount)).alias("known_revenue"),
            sum_money(when(is_final, amount)).alias("final_revenue"),
        )
        .withColumn(
            "difference", (col("final_revenue") - col("known_revenue")).cast(TOTAL_TYPE)
        )
    )
