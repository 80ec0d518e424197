"""Purchase streaming jobs. Each call runs a job once and returns the table it maintains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, when

from tillbook.functions.dates import is_late_arrival
from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.operators.rows import union_by_name
from tillbook.retail import LINE_KEY
from tillbook.sources.merge import filter_to_key_range
from tillbook.sources.scratch import materialize
from tillbook.sources.store import TableStore
from tillbook.streaming.inbox import Inbox
from tillbook.streaming.runner import run_available
from tillbook.warehouse.facts import PURCHASES, get_latest_purchases, merge_purchases

_DATED_LINE_KEY = [*LINE_KEY, "invoice_date"]


def ingest_purchases(purchases: Inbox, job_dir: str) -> DataFrame:
    """Merge new files into the purchase fact. Loads must be complete but may be unordered or duplicated."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        merge_purchases(
            store, materialize(get_latest_purchases(batch_df, per=["delivery"]))
        )

    return run_available(purchases.stream(), job_dir, process_batch).read(PURCHASES)


def update_daily_units(
    purchases: Inbox, job_dir: str, grace_days: int = 7
) -> DataFrame:
    """Maintain daily line counts and unit totals, counting late arrivals separately.

    Loads must arrive complete and in order. Each line is counted from its first load; duplicates
    are ignored no matter how late they arrive.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        lines = materialize(
            batch_df.filter(all_not_null(_DATED_LINE_KEY))
            .groupBy(*_DATED_LINE_KEY, "load_at", "delivery")
            .agg(sum_or_zero("quantity").alias("quantity"))
            .groupBy(*_DATED_LINE_KEY)
            .agg(
                *(
                    min_by(name, "load_at").alias(name)
                    for name in ("load_at", "quantity")
                )
            )
        )
        if "lines" in store:
            existing_lines = filter_to_key_range(
                store.read("lines"), lines, "invoice_id"
            )
            lines = lines.join(existing_lines, _DATED_LINE_KEY, "left_anti")
        is_late = is_late_arrival(grace_days)
        quantity = col("quantity")
        measures = {
            "line_count": when(~is_late, 1),
            "units": when(~is_late, quantity),
            "late_lines": when(is_late, 1),
            "late_units": when(is_late, quantity),
        }
        measure_dfs = [store.append("lines", lines).withColumns(measures)]
        if "daily_units" in store:
            measure_dfs.append(store.read("daily_units"))
        totals = (sum_or_zero(name).alias(name) for name in measures)
        store.replace(
            "daily_units",
            union_by_name(measure_dfs).groupBy("invoice_date").agg(*totals),
        )

    return run_available(purchases.stream(), job_dir, process_batch).read("daily_units")
