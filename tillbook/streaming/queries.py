"""Streaming jobs that replay the loads in a data directory and write to a scratch directory.

The loads are delivered as files in `runs` batches, and the job restarts from its checkpoint
after each batch.
"""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.queries import priced_products
from tillbook.sources.replay import iter_load_batches
from tillbook.sources.scratch import create_scratch_dir
from tillbook.sources.tables import FACT_LOAD_TABLES, read_table
from tillbook.streaming import customers, invoices, purchases
from tillbook.streaming.inbox import Inbox

Result = TypeVar("Result")


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Result],
    sources: Sequence[str],
    runs: int,
    file_format: str = "parquet",
    **static_inputs: DataFrame,
) -> Result:
    work_dir = create_scratch_dir(spark, "stream")
    inboxes = [
        Inbox(spark, f"{work_dir}/{name}", name, file_format) for name in sources
    ]
    for batches in iter_load_batches(
        [read_table(spark, data_dir, name) for name in sources], runs
    ):
        for inbox, loads in zip(inboxes, batches):
            inbox.deliver(loads)
        result = job(*inboxes, job_dir=f"{work_dir}/job", **static_inputs)
    return result


def incremental_file_ingest(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Build the purchase fact table by incrementally merging incoming CSV files."""
    return _backfill(
        spark, data_dir, purchases.ingest_purchases, ["purchase_loads"], runs, "csv"
    )


def stream_daily_units(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Sum daily units from the deduplicated purchase stream, tracking late lines separately."""
    return _backfill(
        spark, data_dir, purchases.update_daily_units, ["purchase_loads"], runs
    )


def stream_price_alerts(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Return an alert for each incoming invoice line that fails list price validation."""
    job = invoices.raise_price_alerts
    products = priced_products(spark, data_dir)
    return _backfill(
        spark, data_dir, job, ["invoice_item_loads"], runs, products=products
    )


def stream_fact_match(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Match the purchase and invoice streams, reporting lines with a late or missing side."""
    return _backfill(spark, data_dir, invoices.match_facts, FACT_LOAD_TABLES, runs)


def stream_current_customers(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Build the current customer table from a stream of updates."""
    return _backfill(
        spark, data_dir, customers.update_directory, ["customer_loads"], runs
    )


def stream_new_customers(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Count first-time buyers per day in the purchase stream, excluding buyers in the extract."""
    job = customers.count_new_customers
    past_purchases = read_table(spark, data_dir, "raw_purchases")
    return _backfill(
        spark, data_dir, job, ["purchase_loads"], runs, past_purchases=past_purchases
    )


def stream_orphan_hold(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Report late-arriving customers and when their buffered purchases were released."""
    sources = ["purchase_loads", "customer_loads"]
    return customers.build_held_orphans_report(
        _backfill(spark, data_dir, customers.hold_orphans, sources, runs)
    )
