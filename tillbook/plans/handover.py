"""Export the clean tables as CSV to four fixed paths for the downstream SQL load."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.tables import clean
from tillbook.deliveries.extract import ExtractError, read_delivery
from tillbook.functions.csv_fields import ISO_DATE
from tillbook.plans.daily_etl import live_run
from tillbook.plans.typed_tables import summarize_load, load_typed_tables
from tillbook.quality.references import handle_orphans, check_references
from tillbook.retail import CLEAN_SCHEMAS, TABLE_NAMES, RetailTables
from tillbook.session import create_literal_df
from tillbook.sources.csv_export import CsvExport, export_csv
from tillbook.sources.scratch import temporary_copies
from tillbook.sources.store import TableStore

log = logging.getLogger(__name__)


@temporary_copies()
def export_delivery(
    spark: SparkSession,
    run_date: date,
    raw_dir: str,
    export_dir: str,
    date_format: str = ISO_DATE,
) -> None:
    """Clean the files in `<raw_dir>/<run_date>` and overwrite the export; orphan rows only warn.

    An invalid delivery raises an ExtractError and leaves the previous export intact.
    """
    tables = clean(read_delivery(spark, f"{raw_dir}/{run_date}", date_format))
    export_csv(spark, tables.named(), export_dir, run_date=str(run_date))
    handle_orphans(check_references(read_export(spark, export_dir)).collect(), "warn")


def read_export(spark: SparkSession, export_dir: str) -> RetailTables:
    """Read the four clean tables using only the exported CSV files."""
    export = CsvExport(spark, export_dir)
    return RetailTables(
        *(export.read(name, CLEAN_SCHEMAS[name]) for name in TABLE_NAMES)
    )


def load_export(
    spark: SparkSession, export_dir: str, table_dir: str, database: str
) -> TableStore:
    """Load the downstream typed tables from an export directory."""
    return load_typed_tables(spark, read_export(spark, export_dir), table_dir, database)


def run_daily_handovers(
    spark: SparkSession,
    run_dates: Iterable[date],
    raw_dir: str,
    work_dir: str,
    database: str,
) -> DataFrame:
    """Export and load each run date in turn, returning per-table row counts and control totals."""
    export_dir, rows = f"{work_dir}/export", []
    for run_date in run_dates:
        try:
            export_delivery(spark, run_date, raw_dir, export_dir)
        except ExtractError as error:
            log.warning("nothing was exported for %s: %s", run_date, error)
        load_metrics = dict.fromkeys(TABLE_NAMES, (0, 0, None, None))
        if source_run := live_run(spark, export_dir):
            load_export(spark, export_dir, f"{work_dir}/tables", database)
            for table, loaded, rejected, *totals, _ in summarize_load(
                spark, database
            ).collect():
                load_metrics[table.partition("_")[2]] = (
                    loaded + rejected,
                    loaded,
                    *totals,
                )
        rows += [
            (run_date, name, source_run, *metrics)
            for name, metrics in load_metrics.items()
        ]
    schema = (
        "run_date date, table_name string, source_run date, file_rows bigint, loaded_rows bigint, "
        "sum_quantity bigint, sum_line_total decimal(38,2)"
    )
    return create_literal_df(spark, rows, schema)
