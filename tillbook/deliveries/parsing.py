"""Parse CSV records into typed rows and aggregate their errors into per-file validation results."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    find_in_set,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from tillbook.deliveries.layouts import FileLayout
from tillbook.functions.csv_fields import (
    has_stray_quote,
    count_occurrences,
    split_fields,
    unquote,
    normalize_nulls,
)


def is_record() -> Column:
    """Return a boolean column that is false for empty or null lines."""
    return coalesce(col("record_text") != "", lit(False))


def header_column_count() -> Column:
    return count_occurrences(col("header_text"), ",") + 1


def header_position(name: str) -> Column:
    """Return the 1-based position of a column in the header, or 0 if it is missing."""
    return find_in_set(lit(name), "header_text")


def parse_records(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Replace `record_text` with the layout's typed columns, matched by header name.

    Also adds `is_record` and, for a malformed record, the `reason` with the first invalid
    `column_name` and `field_text`. Missing trailing fields are null.
    """
    passthrough_cols = [name for name in records.columns if name != "record_text"]
    steps, row_struct = _build_parse_expressions(layout)
    for step in steps:
        records = records.withColumns(step)
    # The inline generator blocks predicate pushdown, which would otherwise duplicate the whole
    # parse expression for each column that a downstream filter references.
    parsed = records.select(*passthrough_cols, inline(array(row_struct)))
    return parsed.select("*", "problem.*").drop("problem")


@lru_cache(maxsize=16)
def _build_parse_expressions(
    layout: FileLayout,
) -> tuple[list[dict[str, Column]], Column]:
    """Return the ordered `withColumns` steps and the parsed row struct built from their output."""
    field_cols = [
        (field, f"text_{n}", f"value_{n}") for n, field in enumerate(layout.fields)
    ]
    steps = [
        {"fields": split_fields(col("record_text"))},
        {
            text: get("fields", header_position(field.header) - 1)
            for field, text, _ in field_cols
        },
        {text: unquote(col(text)) for _, text, _ in field_cols},
        {text: normalize_nulls(col(text)) for _, text, _ in field_cols},
        {value: field.convert(col(text)) for field, text, value in field_cols},
    ]

    def build_error(reason: str, header: str | None, text: Column) -> Column:
        return struct(
            lit(reason).alias("reason"),
            lit(header).cast("string").alias("column_name"),
            text.cast("string").alias("field_text"),
        )

    no_field = None, lit(None)
    first_error = when(
        has_stray_quote(col("record_text")), build_error("stray_quote", *no_field)
    )
    first_error = first_error.when(
        size("fields") > header_column_count(),
        build_error("too_many_fields", *no_field),
    )
    for field, text, value in field_cols:
        cast_failed = col(text).isNotNull() & col(value).isNull()
        first_error = first_error.when(
            cast_failed, build_error("bad_value", field.header, col(text))
        )
    values = [col(value).alias(field.name) for field, _, value in field_cols]
    return steps, struct(
        *values, is_record().alias("is_record"), first_error.alias("problem")
    )


def validate_files(
    parsed: DataFrame, layout: FileLayout, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the validation metrics from `verdict_columns` for each file."""
    return parsed.groupBy(*per).agg(*verdict_columns(layout))


@lru_cache(maxsize=16)
def verdict_columns(layout: FileLayout) -> tuple[Column, ...]:
    """Build aggregates for a file's counts, `status` and `loadable` flag. Empty files are loadable."""
    found_count = sum(
        (header_position(field.header) > 0).cast("int") for field in layout.fields
    )
    record_count = count_if("is_record")
    error_count = count("reason")
    missing_count = F.max(len(layout.fields) - found_count)
    status = (
        when(missing_count.isNull(), "absent")
        .when(missing_count > 0, "bad_header")
        .when(error_count > 0, "bad_records")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        record_count.alias("record_count"),
        error_count.alias("bad_records"),
        missing_count.alias("missing_columns"),
        F.max(header_column_count() - found_count).alias("extra_columns"),
        status.alias("status"),
        status.isin("ok", "empty").alias("loadable"),
    )


def explain(result: Row) -> str:
    """Format a `validate_files` result row as a readable message."""
    return (
        f"{result.status} ({result.missing_columns or 0} columns missing, "
        f"{result.bad_records} of {result.record_count} records bad)"
    )
