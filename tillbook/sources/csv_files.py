"""Read CSV files with headers as raw records, in parallel even within a single file.

Spark's CSV reader assigns a whole file to one task when fields may contain line breaks. This module
reads each input split as text lines instead. Usually each line is a complete record. Otherwise, a
line continues a record exactly when an odd number of quotes precede it, so per-split quote counts
give each split its initial quote state, and only splits with multi-line records are shuffled.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    size,
    struct,
    transform,
    translate,
    when,
)

from tillbook.functions.csv_fields import (
    count_occurrences,
    opens_quoted_field,
    split_fields,
    unquote,
)
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import materialize

_SPLIT_KEY = ["path", "offset"]


def iter_read_strategies(
    spark: SparkSession, path: str
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield (records, validity check) for each strategy for reading a CSV file or directory.

    The check is an aggregate over the records, so it can be evaluated in the pass that consumes
    them. Every part file must have a header. The first strategy assumes one record per line and
    identical headers; the fallback assumes neither.

    Records have `row_no`, `header_text` and `record_text`. `row_no` is a struct that sorts by file
    name and line. Blank lines and header lines have an empty `record_text`, so a file without
    records still exposes its header. A quote that neither opens nor closes a field fails the job,
    since later record boundaries would be unreliable.
    """
    line = col("line")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line_no"),
        (count_occurrences(col("value"), '"') % 2).alias("toggle"),
        col("value").alias("line"),
    )
    lines = lines.withColumn("row_no", struct(*_SPLIT_KEY, "line_no"))
    if (
        header := lines.filter(_is_nonempty_line())
        .select(line, _parse_column_names(line).alias("names"))
        .first()
    ):
        records = lines.select(
            "row_no",
            lit(header.names).alias("header_text"),
            _strip_trailing_cr(_blank_out_header(line == header.line)).alias(
                "record_text"
            ),
            "toggle",
            when(line == header.line, col("path")).alias("headed"),
        )
        num_files = len(lines.inputFiles())
        has_one_header_per_file = (count("headed") == num_files) & (
            size(collect_set("headed")) == num_files
        )
        yield records, (F.max("toggle") == 0) & has_one_header_per_file
    # Materialize because a second scan may use different split boundaries if the cluster is resized.
    records = _assemble_records(materialize(lines))
    yield records.select(
        "row_no", "header_text", _strip_trailing_cr(line).alias("record_text")
    ), lit(True)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records with the first valid read strategy. Validation costs an extra pass."""
    valid_dfs = (
        df
        for df, is_valid in iter_read_strategies(spark, path)
        if df.agg(is_valid).first()[0]
    )
    return next(valid_dfs).select("row_no", "header_text", "record_text")


def with_numeric_row_numbers(df: DataFrame) -> DataFrame:
    """Convert the `row_no` struct of materialized records to a number with the same sort order."""
    splits = df.select(*(f"row_no.{name}" for name in _SPLIT_KEY)).distinct()
    splits = splits.withColumn(
        "split_no", F.row_number().over(Window.orderBy(*_SPLIT_KEY))
    )
    keyed_df = df.withColumns({name: col(f"row_no.{name}") for name in _SPLIT_KEY})
    # The lower 33 bits of `line_no` hold the line's index within its partition.
    row_number = col("split_no") * (1 << 33) + col("row_no.line_no") % (1 << 33)
    return (
        join_dimension(keyed_df, splits, _SPLIT_KEY)
        .withColumn("row_no", row_number)
        .select(df.columns)
    )


def _is_nonempty_line() -> Column:
    return ~col("line").isin("", "\r")


def _blank_out_header(is_header: Column) -> Column:
    return when(is_header, "").otherwise(col("line"))


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), line.substr(lit(1), length(line) - 1)).otherwise(
        line
    )


def _parse_column_names(header: Column) -> Column:
    names = transform(
        split_fields(_strip_trailing_cr(header)),
        lambda n: translate(unquote(n), ",", " "),
    )
    return array_join(names, ",")


def _unbalanced_quotes_error() -> Column:
    return raise_error(concat(lit("unbalanced quotes in "), "path"))


def _assemble_records(lines: DataFrame) -> DataFrame:
    joined_df = lines.join(_describe_splits(lines), _SPLIT_KEY)
    joined_df = joined_df.withColumn(
        "line", _blank_out_header(col("line_no") == col("header_no"))
    )
    single_line_df = joined_df.filter("NOT broken").select(
        "row_no", "header_text", "line"
    )
    return single_line_df.unionByName(
        _merge_multiline_records(joined_df.filter("broken"))
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return one row per input split, with its file's header and its initial quote state."""
    nonempty_line_no = when(_is_nonempty_line(), col("line_no"))
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.sum("toggle").alias("toggles"),
        F.min(nonempty_line_no).alias("first_no"),
        min_by("line", nonempty_line_no).alias("first_line"),
    )
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("offset")
    header = min_by("first_line", when(col("first_no").isNotNull(), col("offset")))
    toggles_before = F.sum("toggles").over(running_window) - col("toggles")
    is_balanced = F.sum("toggles").over(file_window) % 2 == 0
    return materialize(
        splits.select(
            *_SPLIT_KEY,
            _parse_column_names(header.over(file_window)).alias("header_text"),
            when(count("first_no").over(running_window) == 1, col("first_no")).alias(
                "header_no"
            ),
            when(is_balanced, toggles_before)
            .otherwise(_unbalanced_quotes_error())
            .alias("toggles_before"),
            ((col("toggles") > 0) | (toggles_before % 2 == 1)).alias("broken"),
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multi-line record, which may span several splits."""
    running_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    toggles_before = (
        col("toggles_before") + F.sum("toggle").over(running_window) - col("toggle")
    )
    in_quotes = col("before") % 2 == 1
    has_odd_quotes = col("toggle") == 1
    # Quote toggles 2n and 2n + 1 delimit a file's n-th multi-line record.
    record_index = shiftright("before", 1)
    record_id = (
        when(in_quotes, record_index)
        .when(has_odd_quotes & opens_quoted_field(col("line")), record_index)
        .when(has_odd_quotes, _unbalanced_quotes_error())
    )
    sorted_lines = array_sort(collect_list(struct("offset", "line_no", "line")))
    return (
        lines.withColumn("before", toggles_before)
        .groupBy(
            "path",
            "header_text",
            record_id,
            when(~in_quotes & ~has_odd_quotes, col("line_no")),
        )
        .agg(
            F.min("row_no").alias("row_no"),
            array_join(sorted_lines["line"], "\n").alias("line"),
        )
        .select("row_no", "header_text", "line")
    )
