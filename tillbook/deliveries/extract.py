"""Load a daily delivery's four files with their declared types, failing if any is invalid."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from tillbook.cleaning.tables import aggregate_purchases
from tillbook.deliveries.layouts import (
    LAYOUTS,
    FileLayout,
    layouts_for,
    timed_purchases,
)
from tillbook.deliveries.parsing import explain, parse_records, verdict_columns
from tillbook.functions.csv_fields import ISO_DATE
from tillbook.operators.rows import union_by_name
from tillbook.retail import LINE_KEY, RetailTables
from tillbook.session import run_in_parallel, run_with_metrics
from tillbook.sources import files
from tillbook.sources.csv_files import iter_read_strategies
from tillbook.sources.scratch import materialize, release

log = logging.getLogger(__name__)


class ExtractError(ValueError):
    """Raised when a file is missing, lacks a required column or contains a malformed record."""


def load_file(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    save: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Parse, validate and save a CSV file, or a directory of parts with headers, in the same pass.

    Returns the result of `save` and the record count. `save` receives the layout's columns,
    preceded for ordered layouts by a `row_no` that sorts in file order. It must not publish its
    output yet: the file may fail validation or need to be reread because of multiline records.
    """
    require_files(spark, [path])
    columns = ["row_no"] * layout.ordered + layout.columns
    error_message = concat_ws(" ", "reason", "column_name", "field_text")
    sample_error = F.min(when(col("reason").isNotNull(), error_message)).alias(
        "example"
    )
    try:
        for records, is_strategy_valid in iter_read_strategies(spark, path):
            parsed = parse_records(
                records if layout.ordered else records.drop("row_no"), layout
            )
            saved_df, metrics = run_with_metrics(
                parsed,
                [
                    *verdict_columns(layout),
                    sample_error,
                    is_strategy_valid.alias("holds"),
                ],
                lambda df: save(df.filter("is_record").select(columns)),
            )
            if metrics.holds:
                break
            release(saved_df)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ExtractError(f"{path}: unbalanced quotes") from error
    if not metrics.loadable:
        detail = f", such as: {metrics.example}" if metrics.example else ""
        raise ExtractError(f"{path}: {explain(metrics)}{detail}")
    if metrics.status == "empty":
        log.warning("%s has no records", path)
    return saved_df, metrics.record_count


def read_file(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Return the typed rows from `load_file`, materialized for repeated reads."""
    df, _ = load_file(spark, path, layout, materialize)
    return df


def read_delivery(
    spark: SparkSession, csv_dir: str, date_format: str = ISO_DATE
) -> RetailTables:
    """Read the four files in a delivery directory as typed, uncleaned tables."""
    paths = get_delivery_paths(csv_dir)
    layouts = layouts_for(date_format)
    require_files(spark, paths.values())
    tables = run_in_parallel(
        spark, lambda name: read_file(spark, paths[name], layouts[name]), paths
    )
    return RetailTables(**dict(zip(paths, tables)))


def read_timed_purchases(
    spark: SparkSession, date_formats: Mapping[str, str]
) -> DataFrame:
    """Load purchase files, each with its own date format, and aggregate them per sale timestamp.

    `invoice_at` is the wall-clock time as written, or midnight if the format has no time part.
    """

    def read_purchases(path: str) -> DataFrame:
        df = read_file(spark, path, timed_purchases(date_formats[path]))
        return df.withColumn("date_format", lit(date_formats[path]))

    purchases = union_by_name(run_in_parallel(spark, read_purchases, date_formats))
    dated_purchases = purchases.withColumn(
        "invoice_date", col("invoice_at").cast("date")
    )
    return aggregate_purchases(
        dated_purchases, per=["invoice_at", "date_format"]
    ).select(
        *LINE_KEY,
        "invoice_at",
        "customer_id",
        "invoice_date",
        "date_format",
        "quantity",
    )


def get_delivery_paths(csv_dir: str) -> dict[str, str]:
    return {name: f"{csv_dir}/{layout.file_name}" for name, layout in LAYOUTS.items()}


def require_files(spark: SparkSession, paths: Iterable[str]) -> None:
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise ExtractError(f"{', '.join(missing_paths)}: absent")
