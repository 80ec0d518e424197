"""Upserts for the purchase and invoice facts: a load's rows for a line replace earlier ones.

Each stored line carries its source `load_at` (null for the initial extract), and the latest version
is kept. Merges are therefore idempotent and independent of load order.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.cleaning.tables import (
    aggregate_invoices,
    aggregate_purchases,
    deduplicate_purchases,
)
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import TOTAL_TYPE, sum_money
from tillbook.operators.rows import deduplicate_keep_last, union_by_name
from tillbook.retail import BOOKED_LINE_KEY, BOOKING_COLUMNS, LINE_KEY
from tillbook.session import together
from tillbook.sources.load_log import is_in_loads, register_new_loads
from tillbook.sources.merge import read_matching_rows, merge
from tillbook.sources.scratch import materialize, temporary_copies
from tillbook.sources.store import TableStore

PURCHASES = "purchases"
INVOICES = "invoices"
MERGE_LOG = "invoices_merge_log"


def _deduplicate_purchases(df: DataFrame) -> DataFrame:
    return deduplicate_keep_last(df, LINE_KEY, ["load_at", *BOOKING_COLUMNS])


def _deduplicate_invoices(df: DataFrame) -> DataFrame:
    return deduplicate_keep_last(df, LINE_KEY, ["load_at", "quantity", "line_total"])


def get_latest_purchases(loads: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one booking per line from its latest load. `per` distinguishes copies of a load."""
    bookings = aggregate_purchases(loads, ["load_at", *per])
    return _deduplicate_purchases(
        bookings.select(*BOOKED_LINE_KEY, "quantity", "load_at")
    )


def build_purchase_versions(loads: DataFrame) -> DataFrame:
    """Deduplicate purchases to one booking per line and load."""
    return deduplicate_purchases(loads, ["load_at"]).select(
        *BOOKED_LINE_KEY, "quantity", "load_at"
    )


def build_invoice_versions(loads: DataFrame) -> DataFrame:
    """Aggregate invoice items to one row per line and load."""
    lines = aggregate_invoices(loads, ["load_at"])
    return lines.select(*LINE_KEY, "quantity", "line_total", "load_at")


def get_latest_invoices(loads: DataFrame) -> DataFrame:
    """Return each invoice line's totals from its latest load."""
    return _deduplicate_invoices(build_invoice_versions(loads))


def merge_purchases(
    store: TableStore, batch: DataFrame, without: Collection[datetime] = ()
) -> None:
    """Upsert materialized bookings, dropping stored and incoming rows from the `without` loads."""
    merge(
        store,
        PURCHASES,
        batch,
        LINE_KEY,
        lambda df: _deduplicate_purchases(_exclude_loads(df, without)),
    )


def merge_invoices(
    store: TableStore, batch: DataFrame, without: Collection[datetime] = ()
) -> None:
    """Upsert a materialized batch from `build_invoice_versions`; see `merge_purchases`."""
    merge(
        store,
        INVOICES,
        batch,
        LINE_KEY,
        lambda df: _deduplicate_invoices(_exclude_loads(df, without)),
    )


def _exclude_loads(df: DataFrame, load_times: Collection[datetime]) -> DataFrame:
    return df.filter(~is_in_loads(load_times).eqNullSafe(True))


@temporary_copies()
def _initialize_fact_table(
    spark: SparkSession, table_dir: str, name: str, lines: DataFrame
) -> TableStore:
    store = TableStore(spark, table_dir)
    if name in store:
        raise ValueError(f"{table_dir} already holds {name}")
    merge(
        store,
        name,
        materialize(lines.withColumn("load_at", timestamp_ntz_literal(None))),
        LINE_KEY,
    )
    return store


def start_purchase_fact(
    spark: SparkSession, purchases: DataFrame, table_dir: str
) -> TableStore:
    """Initialize the purchase fact table with the deduplicated purchases of a full extract."""
    store = _initialize_fact_table(
        spark, table_dir, PURCHASES, deduplicate_purchases(purchases)
    )
    store.commit()
    return store


@temporary_copies()
def apply_purchase_loads(
    spark: SparkSession, loads: DataFrame, table_dir: str
) -> TableStore:
    """Merge new loads into the purchase fact table, skipping those already applied."""
    store = TableStore(spark, table_dir)
    loads, load_times = register_new_loads(store, PURCHASES, loads)
    if load_times or PURCHASES not in store:
        merge_purchases(store, materialize(get_latest_purchases(loads)))
        store.commit()
    return store


def start_invoice_fact(
    spark: SparkSession, invoices: DataFrame, table_dir: str
) -> TableStore:
    """Initialize the invoice fact from a full extract and seed the merge log with its totals."""
    store = _initialize_fact_table(
        spark, table_dir, INVOICES, aggregate_invoices(invoices)
    )
    initial_metrics = store.read(INVOICES).agg(
        timestamp_ntz_literal(None).alias("load_at"),
        count("*").alias("inserted"),
        *(lit(0).cast("bigint").alias(name) for name in ("updated", "unchanged")),
        sum_money("line_total").alias("amount_change"),
    )
    store.replace(MERGE_LOG, initial_metrics)
    store.commit()
    return store


@temporary_copies()
def apply_invoice_loads(
    spark: SparkSession, loads: DataFrame, table_dir: str
) -> TableStore:
    """Merge new loads into the invoice fact table and log merge metrics for each load."""
    store = TableStore(spark, table_dir)
    loads, load_times = register_new_loads(store, INVOICES, loads)
    if not load_times:
        return store
    batch = materialize(build_invoice_versions(loads))
    metrics = _compute_merge_metrics(
        read_matching_rows(store, INVOICES, batch, LINE_KEY), batch
    )
    # A load is logged even if none of its rows has a complete key.
    metrics = (
        loads.select("load_at").distinct().join(metrics, "load_at", "left").fillna(0)
    )
    together(
        spark,
        lambda: store.append(MERGE_LOG, metrics),
        lambda: merge_invoices(store, batch),
    )
    store.commit()
    return store


def _compute_merge_metrics(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute each load's merge metrics relative to the preceding table state, in a single pass.

    A version that is older than the stored one counts as unchanged.
    """
    preceding_window = (
        Window.partitionBy(*LINE_KEY)
        .orderBy("offered", "load_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = col("before")
    is_insert = previous.isNull()
    is_update = (
        ~is_insert
        & coalesce(col("load_at") > previous.load_at, lit(True))
        & (
            (col("quantity") != previous.quantity)
            | (col("line_total") != previous.line_total)
        )
    )
    amount_delta = when(
        is_insert | is_update, col("line_total") - zeroifnull(previous.line_total)
    )
    return (
        union_by_name([target, batch.withColumn("offered", lit(True))])
        .withColumn(
            "before",
            F.max(struct("load_at", "quantity", "line_total")).over(preceding_window),
        )
        .filter("offered")
        .groupBy("load_at")
        .agg(
            count_if(is_insert).alias("inserted"),
            count_if(is_update).alias("updated"),
            count_if(~is_insert & ~is_update).alias("unchanged"),
            sum_money(amount_delta).alias("amount_change"),
        )
    )


def build_merge_report(store: TableStore) -> DataFrame:
    """Return the merge log with the invoice fact's row count and total amount after each load."""
    cumulative_window = Window.orderBy("load_at")
    return (
        store.read(MERGE_LOG)
        .withColumn("target_rows", F.sum("inserted").over(cumulative_window))
        .withColumn(
            "target_total",
            F.sum("amount_change").over(cumulative_window).cast(TOTAL_TYPE),
        )
        .filter(col("load_at").isNotNull())
        .drop("amount_change")
    )
