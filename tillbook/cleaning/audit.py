"""Audit totals and rejected rows that reconcile the raw fact tables with the cleaned ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillbook.functions.money import TOTAL_TYPE, sum_money
from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name, union_with_label
from tillbook.retail import BOOKED_LINE_KEY, BOOKING_COLUMNS, LINE_KEY
from tillbook.session import create_literal_df
from tillbook.sources.scratch import materialize

# Possible rejection reasons for each fact table.
DROP_OUTCOMES = {"purchases": ("null_key", "superseded"), "invoices": ("null_key",)}


def grand_totals(invoices: DataFrame) -> DataFrame:
    """Return a single row of exact counts and sums over the raw invoice rows."""
    return invoices.agg(
        count("*").alias("row_count"),
        count("quantity").alias("quantity_values"),
        count("line_total").alias("amount_values"),
        sum_or_zero("quantity").alias("total_quantity"),
        sum_money("line_total").alias("total_amount"),
    )


def get_conflicting_purchases(purchases: DataFrame) -> DataFrame:
    """Return the raw rows of lines with conflicting bookings; `kept` flags the retained booking."""
    valid_rows = purchases.filter(all_not_null(BOOKED_LINE_KEY))
    booking = struct(*BOOKING_COLUMNS)
    conflicts = (
        valid_rows.groupBy(*LINE_KEY)
        .agg(F.max(booking).alias("winner"), F.min(booking).alias("weakest"))
        .filter(col("winner") != col("weakest"))
        .drop("weakest")
    )
    is_kept = (booking == col("winner")).alias("kept")
    return join_dimension(valid_rows, materialize(conflicts), LINE_KEY, "inner").select(
        *valid_rows.columns, is_kept
    )


def get_rejected_purchases(purchases: DataFrame) -> DataFrame:
    """Return the raw purchase rows that have a null key column or a superseded booking."""
    null_key_rows = purchases.filter(~all_not_null(BOOKED_LINE_KEY))
    superseded_rows = (
        get_conflicting_purchases(purchases).filter(~col("kept")).drop("kept")
    )
    return union_with_label(
        "outcome", {"null_key": null_key_rows, "superseded": superseded_rows}
    )


def get_rejected_invoices(invoices: DataFrame) -> DataFrame:
    """Return the raw invoice rows that have a null key column."""
    return invoices.filter(~all_not_null(LINE_KEY)).withColumn(
        "outcome", lit("null_key")
    )


def control_totals(table_name: str, raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Total a fact table's rows, quantity and amount by outcome; 'kept' is raw minus rejected."""
    outcomes = [(outcome,) for outcome in ("kept", *DROP_OUTCOMES[table_name])]
    signed_dfs = [
        create_literal_df(raw.sparkSession, outcomes, "outcome string"),
        raw.withColumns({"outcome": lit("kept"), "sign": lit(1)}),
        rejected.withColumns({"outcome": lit("kept"), "sign": lit(-1)}),
        rejected.withColumn("sign", lit(1)),
    ]
    sign = col("sign")
    amount = (
        sum_money(sign * col("line_total"))
        if "line_total" in raw.columns
        else lit(None)
    )
    return (
        union_by_name(signed_dfs)
        .groupBy(lit(table_name).alias("table_name"), "outcome")
        .agg(
            sum_or_zero(sign).alias("raw_rows"),
            sum_or_zero(sign * col("quantity")).alias("quantity"),
            amount.cast(TOTAL_TYPE).alias("line_total"),
        )
    )
