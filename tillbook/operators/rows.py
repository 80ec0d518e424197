"""Union, deduplication and top-k helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by `order_by` for each key. Null is treated as a valid key.

    This uses an aggregation, so each input task shuffles only one candidate per key, regardless of
    the number of duplicates. A single sort column must be non-null; with several, nulls sort first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Separate aggregates let Spark prune columns that are unused downstream.
        agg_exprs = [max_by(name, order_by[0]).alias(name) for name in value_cols]
    else:
        last_row = F.max(
            struct(*order_by, *(name for name in value_cols if name not in order_by))
        )
        agg_exprs = [last_row[name].alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `place`.

    For `k` up to 1,000 Spark applies the limit in each input task, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
