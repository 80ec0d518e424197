"""Daily ETL job: extract four CSV files, clean them in stages, and publish if validation passes."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.cleaning.tables import deduplicate_bookings
from tillbook.deliveries import archive
from tillbook.deliveries.extract import ExtractError, get_delivery_paths
from tillbook.deliveries.layouts import LAYOUTS
from tillbook.functions.csv_fields import ISO_DATE
from tillbook.functions.nulls import all_not_null
from tillbook.plans.stages import (
    STAGE_NAMES,
    load_main_stage,
    read_stage,
    run_stage,
    get_stage_row_counts,
)
from tillbook.quality.references import (
    OrphanPolicy,
    OrphanError,
    handle_orphans,
    check_references,
    count_foreign_key_usage,
)
from tillbook.retail import LINE_KEY, TABLE_NAMES, RetailTables
from tillbook.session import run_in_parallel, create_literal_df
from tillbook.sources import files
from tillbook.sources.csv_export import CsvExport, export_csv
from tillbook.sources.scratch import temporary_copies
from tillbook.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass
class DailyRun:
    """The outcome of a run: 'published', 'failed_extract', 'failed_references' or 'stopped'.

    Row counts refer to the clean tables. `live_run` is the run date of the tables in the output
    directory after this run.
    """

    run_date: date
    status: str = "stopped"
    customers: int | None = None
    products: int | None = None
    purchases: int | None = None
    invoices: int | None = None
    orphans: int | None = None
    live_run: date | None = None
    problem: str | None = None


@temporary_copies()
def run_daily_etl(
    spark: SparkSession,
    run_date: date,
    raw_dir: str,
    stage_dir: str,
    output_dir: str,
    *,
    on_orphans: OrphanPolicy = "fail",
    stop_after: str | None = None,
    date_format: str = ISO_DATE,
) -> DailyRun:
    """Run the cleaning stages on the files in `<raw_dir>/<run_date>` and publish them as CSV.

    A run interrupted by `stop_after` or a crash resumes after its last completed stage when
    restarted on the same files. Any other run starts from scratch and overwrites all stages.
    The four tables are published together, and only after every check has passed.
    """
    if stop_after not in (None, *STAGE_NAMES):
        raise ValueError(f"stop_after must be one of {STAGE_NAMES}, not {stop_after!r}")
    if stage_dir == output_dir:
        raise ValueError("stage_dir and output_dir must be different folders")
    run = DailyRun(run_date)
    store = TableStore(spark, stage_dir)
    try:
        if _run_stages(store, f"{raw_dir}/{run_date}", date_format, stop_after):
            clean = read_stage(store, STAGE_NAMES[-1])
            check_results = check_references(clean).collect()
            orphan_count = sum(result.orphan_rows for result in check_results)
            run = replace(
                run,
                orphans=orphan_count,
                **get_stage_row_counts(store, STAGE_NAMES[-1]),
            )
            handle_orphans(check_results, on_orphans)
            export_csv(spark, clean.named(), output_dir, run_date=str(run_date))
            run.status = "published"
    except ExtractError as error:
        run.status, run.problem = "failed_extract", str(error)
    except OrphanError as error:
        run.status, run.problem = "failed_references", str(error)

    if run.status != "stopped":
        # Reopen the store to avoid committing partial writes from an invalid delivery.
        TableStore(spark, stage_dir).commit(unfinished=None)
    run.live_run = live_run(spark, output_dir)
    log.log(logging.ERROR if run.problem else logging.INFO, "%s", run)
    return run


def _run_stages(
    store: TableStore, delivery_dir: str, date_format: str, stop_after: str | None
) -> bool:
    """Run the pending stages for a delivery. Return False if stopped by `stop_after`."""
    spark = store.spark
    fingerprint = {
        path: files.fingerprint(spark, path)
        for path in get_delivery_paths(delivery_dir).values()
    }
    fingerprint["date_format"] = date_format
    completed_stages = (
        store.notes["finished"] if store.notes.get("unfinished") == fingerprint else []
    )
    for stage in STAGE_NAMES:
        if stage not in completed_stages:
            if completed_stages:
                run_stage(store, stage)
            else:
                load_main_stage(store, delivery_dir, date_format)
            completed_stages = [*completed_stages, stage]
            store.commit(unfinished=fingerprint, finished=completed_stages)
        if stage == stop_after:
            return False
    return True


def live_run(spark: SparkSession, output_dir: str) -> date | None:
    """Return the run date of the published tables, or None unless all four share one run date."""
    export = CsvExport(spark, output_dir)
    run_dates = {
        name in export and export.label(name)["notes"].get("run_date")
        for name in TABLE_NAMES
    }
    return (
        date.fromisoformat(*run_dates)
        if len(run_dates) == 1 and all(run_dates)
        else None
    )


def build_run_history(spark: SparkSession, runs: Iterable[DailyRun]) -> DataFrame:
    """Return the outcomes of the given runs as a DataFrame."""
    column_types = {
        "run_date": "date",
        "status": "string",
        **dict.fromkeys((*TABLE_NAMES, "orphans"), "bigint"),
        "live_run": "date",
    }
    rows = [[getattr(run, name) for name in column_types] for run in runs]
    return create_literal_df(
        spark,
        rows,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


@temporary_copies()
def publishable_days(records: DataFrame) -> list[date]:
    """Validate all archived run dates at once and return those the job would publish, sorted."""
    extracts = run_in_parallel(
        records.sparkSession,
        lambda name: archive.extract_valid_files(records, LAYOUTS[name]),
        TABLE_NAMES,
    )
    extracted_dates = set.intersection(*(set(extract.days) for extract in extracts))
    raw = RetailTables(*(extract.rows for extract in extracts))
    tables = raw._replace(
        purchases=deduplicate_bookings(raw.purchases, per=["run_date"]),
        invoices=raw.invoices.filter(all_not_null(LINE_KEY)),
    )
    orphans = count_foreign_key_usage(tables, per=["run_date"]).filter(~col("listed"))
    dates_with_orphans = {
        row.run_date for row in orphans.select("run_date").distinct().collect()
    }
    return sorted(extracted_dates - dates_with_orphans)
