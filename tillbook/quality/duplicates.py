"""Checks for duplicate keys, conflicting invoices and inconsistent names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from tillbook.cleaning.audit import get_conflicting_purchases
from tillbook.cleaning.tables import aggregate_purchases
from tillbook.functions.nulls import sum_or_zero
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_with_label
from tillbook.retail import BOOKED_LINE_KEY, BOOKING_COLUMNS, LINE_KEY, PRIMARY_KEYS
from tillbook.sources.scratch import materialize


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts in `copies`. Null keys are included."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def count_duplicate_key_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `repeated_keys`, but also count distinct rows as `variants` (1 for exact duplicates)."""
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
    )


def summarize_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each retail table's duplicate primary keys and the rows deduplication would remove."""
    summaries = {
        name: repeated_keys(df, PRIMARY_KEYS[name]).agg(
            count("*").alias("repeated_keys"),
            sum_or_zero(col("copies") - 1).alias("surplus_rows"),
        )
        for name, df in tables.items()
    }
    return union_with_label("table_name", summaries)


def find_duplicate_bookings(purchases: DataFrame) -> DataFrame:
    """Return bookings that share a line key, flagging those retained by deduplication."""
    conflicts_df = materialize(
        aggregate_purchases(get_conflicting_purchases(purchases), per=["kept"])
    )
    joined_df = join_dimension(
        conflicts_df, repeated_keys(conflicts_df, LINE_KEY), LINE_KEY
    )
    return joined_df.select(*BOOKED_LINE_KEY, "quantity", "copies", "kept")


def find_invoice_conflicts(purchases: DataFrame) -> DataFrame:
    """Return invoices with more than one distinct date or customer, ignoring nulls."""
    return (
        purchases.filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id", *BOOKING_COLUMNS)
        .count()
        .groupBy("invoice_id")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("invoice_date").alias("date_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
        .filter((col("date_count") > 1) | (col("customer_count") > 1))
    )


def _normalize_text(column: str) -> Column:
    """Lowercase a string column, then collapse and trim its whitespace."""
    return trim(regexp_replace(lower(column), r"[ \t\r\n]+", " "))


def find_label_variants(df: DataFrame, column: str) -> DataFrame:
    """Return values that differ only in case or whitespace from their most frequent form.

    That form is returned as `usual_label`. Reports match text exactly, so each variant ends up in
    a separate group.
    """
    labels_df = (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("label"))
        .agg(count("*").alias("row_count"))
        .withColumn("folded", _normalize_text("label"))
    )
    most_frequent = min_by("label", struct(-col("row_count"), "label")).alias(
        "usual_label"
    )
    canonical_df = labels_df.groupBy("folded").agg(most_frequent)
    return (
        join_dimension(labels_df, canonical_df, "folded")
        .filter("label <> usual_label")
        .drop("folded")
    )


def find_duplicate_product_names(products: DataFrame) -> DataFrame:
    """Return products that share a name with another product ID, ignoring case and spacing."""
    normalized_df = products.select(
        "product_id", "item", _normalize_text("item").alias("name")
    ).filter(col("product_id").isNotNull() & (col("name") != ""))
    duplicates_df = (
        normalized_df.groupBy("name")
        .agg(
            F.min("product_id").alias("first_product_id"),
            count("*").alias("product_count"),
        )
        .filter(col("product_count") > 1)
    )
    return join_dimension(normalized_df, duplicates_df, "name", "inner").drop("name")
