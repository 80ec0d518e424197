"""Trial runs of the batch jobs on a data directory, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.cleaning.tables import clean
from tillbook.deliveries.archive import list_run_dates, restore_files
from tillbook.plans import daily_etl, handover, typed_tables
from tillbook.plans.analyst_batch import run_analyst_batch
from tillbook.plans.stages import checkpoint_stages
from tillbook.retail import CLEAN_SCHEMAS
from tillbook.session import create_literal_df
from tillbook.sources.catalog import generate_temp_database_name
from tillbook.sources.csv_export import CsvExport
from tillbook.sources.scratch import create_scratch_dir
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_extract, read_table


def _prepare_etl_dirs(records: DataFrame) -> dict[str, str]:
    work_dir = create_scratch_dir(records.sparkSession, "daily-etl")
    return {
        "raw_dir": restore_files(records),
        "stage_dir": f"{work_dir}/stages",
        "output_dir": f"{work_dir}/output",
    }


def daily_etl_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL for each archived run date in order and return the run history."""
    records = read_table(spark, data_dir, "csv_records")
    dirs = _prepare_etl_dirs(records)
    runs = [
        daily_etl.run_daily_etl(spark, run_date, **dirs)
        for run_date in list_run_dates(records)
    ]
    return daily_etl.build_run_history(spark, runs)


def daily_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery on the latest publishable date: stop, resume, rerun and return the invoices."""
    records = read_table(spark, data_dir, "csv_records")
    run_dates = daily_etl.publishable_days(records)
    if not run_dates:
        return create_literal_df(spark, [], CLEAN_SCHEMAS["invoices"])
    dirs = _prepare_etl_dirs(records.filter(col("run_date") == run_dates[-1]))
    for stop_after in ("duplicates", None, None):
        run = daily_etl.run_daily_etl(
            spark, run_dates[-1], **dirs, stop_after=stop_after
        )
        if run.problem:
            raise RuntimeError(f"the drill ended as {run.status}: {run.problem}")
    return CsvExport(spark, dirs["output_dir"]).read("invoices")


def export_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each archived run date to the same paths and return the SQL load metrics for each."""
    records = read_table(spark, data_dir, "csv_records")
    dirs = restore_files(records), create_scratch_dir(spark, "handover")
    return handover.run_daily_handovers(
        spark, list_run_dates(records), *dirs, generate_temp_database_name()
    )


def stage_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four checkpointed stages on the extract and profile every table at each stage."""
    store = TableStore(spark, create_scratch_dir(spark, "stages"))
    return checkpoint_stages(store, read_extract(spark, data_dir))


def clean_analyse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst batch on the extract and return each output's row count and control total."""
    export_dir = create_scratch_dir(spark, "analyst-batch")
    return run_analyst_batch(
        spark, read_extract(spark, data_dir), export_dir
    ).control_totals()


def _load_temp_database(spark: SparkSession, data_dir: str) -> str:
    database = generate_temp_database_name()
    tables = clean(read_extract(spark, data_dir))
    table_dir = create_scratch_dir(spark, "typed-tables")
    typed_tables.load_typed_tables(
        spark, tables, table_dir, database, keys_are_unique=True
    )
    return database


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean extract into the typed tables and count loaded and rejected rows per table."""
    return typed_tables.summarize_load(spark, _load_temp_database(spark, data_dir))


def typed_table_reports(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the typed tables, then report on retention, low-spend customers and best sellers."""
    return typed_tables.build_standard_reports(
        spark, _load_temp_database(spark, data_dir), **options
    )


def typed_table_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed tables, then aggregate spend by customer type in SQL."""
    return typed_tables.spend_by_type(spark, _load_temp_database(spark, data_dir))
