"""Table size and null profiling. Each table is scanned once and only counts are shuffled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tillbook.operators.rows import union_with_label


def _count_nulls(column: str) -> Column:
    return count("*") - count(column)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and an `is_empty` flag."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts).withColumn(
        "is_empty", col("row_count") == 0
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null counts for columns that contain nulls. Empty strings do not count as null."""

    def count_by_column(df: DataFrame) -> DataFrame:
        wide_df = df.agg(*(_count_nulls(name).alias(name) for name in df.columns))
        return wide_df.unpivot([], df.columns, "column_name", "null_count")

    counts_df = union_with_label(
        "table_name", {name: count_by_column(df) for name, df in tables.items()}
    )
    return counts_df.filter(col("null_count") > 0)


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row, column and null cell counts."""

    def compute_shape(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            sum(map(_count_nulls, df.columns)).alias("null_cells"),
        )

    return union_with_label(
        "table_name", {name: compute_shape(df) for name, df in tables.items()}
    )
