"""An incremental monthly product revenue table that handles late rows and corrections.

The state of every line is stored alongside the summary. Each run subtracts the affected lines'
previous contributions, adds their new ones, and rewrites only the month partitions that change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import sum_money
from tillbook.operators.rows import union_by_name
from tillbook.retail import LINE_KEY
from tillbook.session import together
from tillbook.sources.load_log import register_new_loads
from tillbook.sources.merge import read_matching_rows, merge
from tillbook.sources.scratch import materialize, temporary_copies
from tillbook.sources.store import TableStore
from tillbook.warehouse.point_in_time import is_sale, build_line_updates, line_states

LINES_TABLE = "lines"
SUMMARY_TABLE = "monthly_product_revenue"


def _compute_revenue_deltas(states: DataFrame, sign: int) -> DataFrame:
    return states.filter(is_sale()).select(
        truncate_to_month("invoice_date").alias("sale_month"),
        "product_id",
        lit(sign).alias("sale_count"),
        (sign * col("quantity")).alias("quantity"),
        (sign * col("line_total")).alias("revenue"),
    )


def _aggregate_monthly_revenue(*dfs: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in ("sale_count", "quantity"))
    revenue = sum_money("revenue").alias("revenue")
    return union_by_name(dfs).groupBy("sale_month", "product_id").agg(*counts, revenue)


def _update_summary(
    store: TableStore, old_states: DataFrame, new_states: DataFrame
) -> None:
    updates = materialize(
        _aggregate_monthly_revenue(
            _compute_revenue_deltas(new_states, 1),
            _compute_revenue_deltas(old_states, -1),
        ).filter("sale_count <> 0 OR quantity <> 0 OR revenue <> 0")
    )
    months = [
        row.sale_month for row in updates.select("sale_month").distinct().collect()
    ]
    if SUMMARY_TABLE in store:
        updates = _aggregate_monthly_revenue(
            store.read_partitions(SUMMARY_TABLE, months), updates
        ).filter("sale_count > 0")
    store.replace_partitions(SUMMARY_TABLE, updates, "sale_month", months)


@temporary_copies()
def refresh(
    spark: SparkSession,
    purchase_loads: DataFrame,
    invoice_loads: DataFrame,
    table_dir: str,
) -> TableStore:
    """Apply unprocessed purchase and invoice loads to the summary. Each load must be complete."""
    store = TableStore(spark, table_dir)
    purchases = register_new_loads(store, "purchase_loads", purchase_loads)
    invoices = register_new_loads(store, "invoice_item_loads", invoice_loads)
    if store.version and not (purchases.times or invoices.times):
        return store
    batch = materialize(line_states(build_line_updates(purchases.rows, invoices.rows)))
    old_states = (
        read_matching_rows(store, LINES_TABLE, batch, LINE_KEY)
        if LINES_TABLE in store
        else batch.limit(0)
    )
    together(
        spark,
        lambda: _update_summary(
            store, old_states, line_states(union_by_name([old_states, batch]))
        ),
        lambda: merge(store, LINES_TABLE, batch, LINE_KEY, line_states),
    )
    store.commit()
    return store
