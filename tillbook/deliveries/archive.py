"""Validate, extract and compare archived deliveries for multiple run dates in one pass.

An invalid file is rejected in full without affecting other dates. Only the validation results,
one row per date and file, are collected to the driver.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lpad,
    map_from_arrays,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillbook.deliveries.layouts import LAYOUTS, FileLayout, layouts_for
from tillbook.deliveries.parsing import explain, validate_files, parse_records
from tillbook.functions.csv_fields import ISO_DATE
from tillbook.operators.rows import union_by_name
from tillbook.sources import files
from tillbook.sources.scratch import materialize, create_scratch_dir

log = logging.getLogger(__name__)

_FILE_KEY = ["run_date", "file_name"]
_FILE_NAMES = [layout.file_name for layout in LAYOUTS.values()]


def _parse_archive(archive: DataFrame, layout: FileLayout) -> DataFrame:
    return parse_records(archive.filter(col("file_name") == layout.file_name), layout)


def list_run_dates(archive: DataFrame) -> list[date]:
    return sorted(
        run_date for (run_date,) in archive.select("run_date").distinct().collect()
    )


def bad_records(archive: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Return every record that would cause its file to be rejected, with the reason."""
    return union_by_name(
        _parse_archive(archive, layout)
        .filter(col("reason").isNotNull())
        .select("row_no", *_FILE_KEY, "reason", "column_name", "field_text")
        for layout in layouts_for(date_format).values()
    )


def validate_deliveries(archive: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """Return a validation result for each run date and expected file, including missing files."""
    layouts = layouts_for(date_format).values()
    results = union_by_name(
        validate_files(_parse_archive(archive, layout), layout, _FILE_KEY)
        for layout in layouts
    )
    run_dates = archive.select("run_date").distinct()
    expected_files = run_dates.withColumn("file_name", explode(lit(_FILE_NAMES)))
    missing_defaults = {
        "record_count": 0,
        "bad_records": 0,
        "status": "absent",
        "loadable": False,
    }
    return expected_files.join(results, _FILE_KEY, "left").fillna(missing_defaults)


class ExtractResult(NamedTuple):
    """The typed records of one source file and the sorted run dates on which it is valid."""

    rows: DataFrame
    days: list[date]


def extract_valid_files(archive: DataFrame, layout: FileLayout) -> ExtractResult:
    """Load one source file for each run date on which it is valid, logging any failures."""
    parsed = materialize(_parse_archive(archive, layout))
    valid_dates = []
    for result in sorted(validate_files(parsed, layout, ["run_date"]).collect()):
        if result.loadable:
            valid_dates.append(result.run_date)
        else:
            log.warning(
                "%s of %s failed: %s",
                layout.file_name,
                result.run_date,
                explain(result),
            )
    valid_rows = parsed.filter(col("is_record") & col("run_date").isin(valid_dates))
    return ExtractResult(
        valid_rows.select("row_no", "run_date", *layout.columns), valid_dates
    )


def product_changes(archive: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive valid product files."""
    products, run_dates = extract_valid_files(archive, LAYOUTS["products"])
    prev_dates, next_dates = (
        lit(dates).cast("array<date>") for dates in (run_dates[:-1], run_dates[1:])
    )
    run_date = col("run_date")
    attributes = struct("item", "category", "price")
    next_run_date = map_from_arrays(prev_dates, next_dates)[run_date]
    prev_run_date = map_from_arrays(next_dates, prev_dates)[run_date]
    # Emit each record twice: as the new state for its run date and the old state for the next.
    states = union_by_name(
        [
            products.withColumn("new", attributes),
            products.withColumns({"old": attributes, "run_date": next_run_date}),
        ]
    )

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("row_no"))).alias(name)

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        states.filter(col("product_id").isNotNull() & run_date.isin(run_dates[1:]))
        .groupBy(run_date, "product_id")
        .agg(last_non_null("old"), last_non_null("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            run_date,
            "product_id",
            prev_run_date.alias("previous_run"),
            change_kind.alias("change_kind"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def restore_files(archive: DataFrame) -> str:
    """Restore archived deliveries to `<scratch_dir>/<run_date>/<file_name>`.

    Each file becomes a directory of part files, so a large file is written by many tasks. Every
    part has a header, and part names sort in record order. Returns the scratch directory.
    """
    spark = archive.sparkSession
    scratch_dir = create_scratch_dir(spark, "deliveries")
    partition_cols = [*_FILE_KEY, "part"]
    record = coalesce("record_text", lit(""))
    is_first_row = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("row_no")) == 1
    )
    line = when(is_first_row, concat_ws("\n", "header_text", record)).otherwise(record)
    (
        archive.filter(col("file_name").isin(_FILE_NAMES))
        .repartitionByRange(*_FILE_KEY, "row_no")
        .withColumn("part", lpad(spark_partition_id().cast("string"), 8, "0"))
        .withColumn("line", line)
        .sortWithinPartitions(*partition_cols, "row_no")
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .text(f"{scratch_dir}/_parts")
    )
    for date_dir in files.list_names(spark, f"{scratch_dir}/_parts"):
        for file_dir in files.list_names(spark, f"{scratch_dir}/_parts/{date_dir}"):
            target = f"{scratch_dir}/{date_dir.partition('=')[2]}/{file_dir.partition('=')[2]}"
            files.reveal(spark, f"{scratch_dir}/_parts/{date_dir}/{file_dir}", target)
    return scratch_dir
