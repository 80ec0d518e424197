"""Invoice streaming jobs. Each call runs a job once and returns the table it maintains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, when

from tillbook.cleaning.tables import aggregate_invoices
from tillbook.functions.nulls import all_not_null
from tillbook.operators.rows import union_by_name
from tillbook.quality.prices import price_alerts
from tillbook.retail import LINE_KEY
from tillbook.sources.merge import merge
from tillbook.sources.scratch import materialize
from tillbook.sources.store import TableStore
from tillbook.streaming.inbox import Inbox
from tillbook.streaming.runner import run_available


def _deduplicate_loads(store: TableStore, batch_df: DataFrame) -> DataFrame:
    """Record new loads and return their rows, from one delivery each. Loads must be complete."""
    loads = batch_df.groupBy("load_at").agg(F.min("delivery").alias("delivery"))
    if "loads" in store:
        loads = loads.join(store.read("loads"), "load_at", "left_anti")
    return batch_df.join(
        store.append("loads", loads), ["load_at", "delivery"], "left_semi"
    )


def raise_price_alerts(invoices: Inbox, products: DataFrame, job_dir: str) -> DataFrame:
    """Append an alert per invalid price in each load. Loads must arrive complete, in any order."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        lines = aggregate_invoices(_deduplicate_loads(store, batch_df), per=["load_at"])
        store.append(
            "alerts", price_alerts(lines, products).drop("quantity", "line_total")
        )

    return run_available(invoices.stream(), job_dir, process_batch).read("alerts")


def match_facts(
    purchases: Inbox, invoices: Inbox, job_dir: str, tolerance_hours: int = 72
) -> DataFrame:
    """Track each line's first purchase and invoice load times and whether they are within tolerance."""
    purchase_at = col("purchase_at")
    invoice_at = col("invoice_at")
    tolerance = make_dt_interval(hours=lit(tolerance_hours))
    match_status = (
        when(invoice_at.isNull(), "purchase_only")
        .when(purchase_at.isNull(), "invoice_only")
        .when(F.abs(purchase_at - invoice_at) <= tolerance, "matched")
        .otherwise("matched_late")
    )

    def reconcile_lines(df: DataFrame) -> DataFrame:
        first_load_times = (
            F.min(name).alias(name) for name in ("purchase_at", "invoice_at")
        )
        return (
            df.groupBy(*LINE_KEY)
            .agg(*first_load_times)
            .withColumn("match_status", match_status)
        )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        merge(
            store,
            "pairs",
            materialize(reconcile_lines(batch_df)),
            LINE_KEY,
            reconcile_lines,
        )

    combined_stream = union_by_name(
        inbox.stream()
        .filter(all_not_null(LINE_KEY))
        .select(*LINE_KEY, col("load_at").alias(name))
        for inbox, name in [(purchases, "purchase_at"), (invoices, "invoice_at")]
    )
    return run_available(combined_stream, job_dir, process_batch).read("pairs")
