"""Raw layer that stores every load as received, including reruns and withdrawn loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillbook.operators.rows import union_by_name, union_with_label
from tillbook.retail import LINE_KEY, RetailTables
from tillbook.session import run_in_parallel
from tillbook.sources.load_log import (
    LoadBatch,
    is_in_loads,
    get_logged_load_times,
    register_new_loads,
)
from tillbook.sources.store import TableStore
from tillbook.sources.tables import FACT_LOAD_TABLES, LOAD_TABLES

WITHDRAWN = "withdrawn"


def append_new_loads(store: TableStore, table_name: str, loads: DataFrame) -> LoadBatch:
    """Append each new load in full to a raw table and return those that are not withdrawn."""
    new_loads = register_new_loads(store, table_name, loads)
    withdrawn_times = get_logged_load_times(store, WITHDRAWN)
    if table_name in store and not new_loads.times:
        return LoadBatch(store.read(table_name, []), [])
    active_df = store.append(table_name, new_loads.rows).filter(
        ~is_in_loads(withdrawn_times)
    )
    return LoadBatch(
        active_df, sorted(set(new_loads.times).difference(withdrawn_times))
    )


def append_all_source_loads(store: TableStore, loads: RetailTables) -> list[LoadBatch]:
    """Run `append_new_loads` for all four sources in parallel."""
    sources = zip(LOAD_TABLES, loads)
    return run_in_parallel(
        store.spark, lambda source: append_new_loads(store, *source), sources
    )


def get_active_loads(store: TableStore, table_name: str) -> LoadBatch:
    """Return all recorded loads of a source, excluding withdrawn loads."""
    withdrawn_times = get_logged_load_times(store, WITHDRAWN)
    active_times = sorted(
        set(get_logged_load_times(store, table_name)).difference(withdrawn_times)
    )
    return LoadBatch(
        store.read(table_name).filter(~is_in_loads(withdrawn_times)), active_times
    )


def create_raw_views(store: TableStore) -> None:
    """Register each raw table as a temporary view named `raw_<source>`."""
    for name in LOAD_TABLES:
        store.read(name).createOrReplaceTempView(f"raw_{name}")


def append_to_raw_layer(
    spark: SparkSession, loads: RetailTables, raw_dir: str
) -> TableStore:
    """Run the raw layer standalone: append new loads, commit and register the views."""
    store = TableStore(spark, raw_dir)
    append_all_source_loads(store, loads)
    store.commit()
    create_raw_views(store)
    return store


def get_load_row_counts(store: TableStore) -> DataFrame:
    """Count the rows of each load in the raw tables, with a running total per source."""
    counts_by_source = {
        name: store.read(name).groupBy("load_at").agg(count("*").alias("row_count"))
        for name in LOAD_TABLES
    }
    running_total = F.sum("row_count").over(
        Window.partitionBy("source_name").orderBy("load_at")
    )
    return union_with_label("source_name", counts_by_source).withColumn(
        "rows_so_far", running_total
    )


def get_line_audit_trail(store: TableStore) -> DataFrame:
    """Return each line's record count and first and last load times across both fact sources."""
    records = union_by_name(
        store.read(name).select(*LINE_KEY, "load_at") for name in FACT_LOAD_TABLES
    )
    return records.groupBy(*LINE_KEY).agg(
        count("*").alias("raw_rows"),
        F.min("load_at").alias("first_load_at"),
        F.max("load_at").alias("last_load_at"),
    )
