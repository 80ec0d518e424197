"""Four checkpointed cleaning stages, each reading the previous stage's output.

Row and null counts are collected while a table is written and committed with it, so reporting them
requires no extra scan or write.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull

from tillbook.cleaning.tables import (
    deduplicate,
    flag_anomalies,
    roll_up,
    aggregate_table,
)
from tillbook.deliveries.extract import get_delivery_paths, load_file, require_files
from tillbook.deliveries.layouts import layouts_for
from tillbook.operators.rows import union_with_label
from tillbook.quality.prices import price_extremes
from tillbook.quality.profile import compute_table_shapes
from tillbook.retail import TABLE_NAMES, RetailTables
from tillbook.session import run_in_parallel, create_literal_df, run_with_metrics
from tillbook.sources.store import TableStore

log = logging.getLogger(__name__)

# The transformation applied at each stage.
STAGES = {
    "main": roll_up,
    "nulls": lambda tables: tables,
    "duplicates": deduplicate,
    "anomaly": flag_anomalies,
}
STAGE_NAMES = tuple(STAGES)
_PREVIOUS_STAGE = dict(zip(STAGE_NAMES[1:], STAGE_NAMES))


def report_prices(before: RetailTables, after: RetailTables) -> DataFrame:
    return price_extremes(
        after.invoices.filter("price_flag = 'invalid'"), before.products
    )


def log_report(title: str, report: DataFrame) -> None:
    """Collect and log a report. Its size should scale with tables and columns, not data volume."""
    if log.isEnabledFor(logging.INFO):
        for row in report.collect():
            log.info("%s: %s", title, row.asDict())


def read_stage(store: TableStore, stage: str) -> RetailTables:
    return RetailTables(*(store.read(f"{stage}_{name}") for name in TABLE_NAMES))


def get_stage_row_counts(store: TableStore, stage: str) -> dict[str, int]:
    """Return the row count of each table in a checkpointed stage."""
    return {name: store.notes[f"{stage}_{name}"]["rows"] for name in TABLE_NAMES}


def load_main_stage(store: TableStore, delivery_dir: str, date_format: str) -> None:
    """Parse a delivery directly into the first stage. The caller must commit on success."""
    paths = get_delivery_paths(delivery_dir)
    layouts = layouts_for(date_format)
    require_files(store.spark, paths.values())

    def load_table(name: str) -> int:
        def aggregate_and_save(df: DataFrame) -> DataFrame:
            return _save_table(store, f"main_{name}", aggregate_table(name, df))

        _, record_count = load_file(
            store.spark, paths[name], layouts[name], aggregate_and_save
        )
        return record_count

    store.notes["records"] = dict(
        zip(TABLE_NAMES, run_in_parallel(store.spark, load_table, TABLE_NAMES))
    )
    _log_stage(store, "main")


def run_stage(store: TableStore, stage: str) -> None:
    """Run a stage on the previous stage's output and log its report. The caller must commit."""
    before = read_stage(store, _PREVIOUS_STAGE[stage])
    after = _save_stage(store, stage, before, share_unchanged=True)
    if stage == "anomaly":
        store.replace("anomaly_report", report_prices(before, after))
    _log_stage(store, stage)


def build_stage_report(store: TableStore, stage: str) -> DataFrame:
    """Return a stage's report: merged rows, nulls, duplicates or extreme invalid prices."""
    report_builders = {
        "main": lambda: _build_row_count_report(store, store.notes["records"], stage),
        "nulls": lambda: _build_null_report(store, stage),
        "duplicates": lambda: _build_row_count_report(
            store, get_stage_row_counts(store, _PREVIOUS_STAGE[stage]), stage
        ),
        "anomaly": lambda: store.read("anomaly_report"),
    }
    return report_builders[stage]()


def checkpoint_stages(store: TableStore, raw: RetailTables) -> DataFrame:
    """Write all stages in full, overwriting earlier checkpoints, and profile each saved table."""
    tables, shapes = raw, {}
    for stage in STAGES:
        tables = _save_stage(store, stage, tables, share_unchanged=False)
        tables_to_profile = {
            name: df.drop("row_no") for name, df in tables.named().items()
        }
        shapes[stage] = compute_table_shapes(tables_to_profile)
    store.commit()
    return union_with_label("stage", shapes)


def _save_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    null_metrics = [count_if(isnull(column)).alias(column) for column in df.columns]
    metrics = [F.count("*").alias("rows"), *null_metrics]
    saved_df, (row_count, *null_counts) = run_with_metrics(
        df, metrics, lambda df: store.replace(name, df)
    )
    store.notes[name] = {"rows": row_count, "nulls": dict(zip(df.columns, null_counts))}
    return saved_df


def _save_stage(
    store: TableStore, stage: str, before: RetailTables, *, share_unchanged: bool
) -> RetailTables:
    """Write a stage's tables, optionally reusing the previous stage's files for unchanged ones."""
    tables_to_write = {}
    for table, input_df, output_df in zip(TABLE_NAMES, before, STAGES[stage](before)):
        name = f"{stage}_{table}"
        if output_df is input_df and share_unchanged:
            source = f"{_PREVIOUS_STAGE[stage]}_{table}"
            store.link(name, source)
            store.notes[name] = store.notes[source]
        else:
            tables_to_write[name] = output_df
    run_in_parallel(
        store.spark,
        lambda name: _save_table(store, name, tables_to_write[name]),
        tables_to_write,
    )
    return read_stage(store, stage)


def _log_stage(store: TableStore, stage: str) -> None:
    if log.isEnabledFor(logging.INFO):
        log_report(stage, build_stage_report(store, stage))


def _build_row_count_report(
    store: TableStore, before: Mapping[str, int], stage: str
) -> DataFrame:
    after = get_stage_row_counts(store, stage)
    rows = [
        (name, before[name], after[name], before[name] - after[name])
        for name in TABLE_NAMES
    ]
    schema = (
        "table_name string, rows_before bigint, rows_after bigint, removed_rows bigint"
    )
    return create_literal_df(store.spark, rows, schema)


def _build_null_report(store: TableStore, stage: str) -> DataFrame:
    rows = [
        (name, column, count)
        for name in TABLE_NAMES
        for column, count in store.notes[f"{stage}_{name}"]["nulls"].items()
        if count
    ]
    schema = "table_name string, column_name string, null_count bigint"
    return create_literal_df(store.spark, rows, schema)
