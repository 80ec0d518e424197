"""Merge a small batch into a large stored table by key.

The table is range-partitioned on its leading key, an integer. A merge rewrites only the affected
partitions, so new invoices and recent corrections leave most of a fact table untouched, and small
loads never accumulate as small files. Oversized partitions are split. Keys must not be null. The
batch is read several times, so materialize it first.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    percentile_approx,
    split,
    when,
)

from tillbook.operators.rows import deduplicate_keep_last, union_by_name
from tillbook.operators.shares import spread_in_order
from tillbook.sources.store import TableStore

# With n partitions, each may hold n times this many rows. A trillion rows need about 1,000 partitions.
FOLDER_ROWS = 1_000_000

_RANGE_COLUMN = "keys_from"
_MIN_KEY = -(2**63)


def filter_to_key_range(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter stored rows to the batch's range of `key`, so that other row groups are skipped."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return stored_df.filter(col(key).between(lit(min_key), lit(max_key)))


def read_matching_rows(
    store: TableStore, name: str, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of a merged table whose keys occur in the batch, pruning other partitions."""
    stored_df = store.read(
        name,
        _find_affected_partitions(
            _get_range_partitions(store, name), batch_df, keys[0]
        ),
    )
    return stored_df.join(batch_df, list(keys), "left_semi")


def merge(
    store: TableStore,
    name: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Merge a batch into a table, creating the table if needed. The caller must commit.

    `combine` receives the union of stored and new rows, already partitioned by key, and returns the
    rows to store for each key. The batch should be pre-aggregated to a few rows per key.
    """
    partitions = _get_range_partitions(store, name)
    affected_paths = _find_affected_partitions(partitions, batch_df, keys[0])
    rows = (
        union_by_name([store.read(name, affected_paths), batch_df])
        if name in store
        else batch_df
    )
    range_starts = _split_oversized_ranges(
        sorted({_MIN_KEY, *partitions}), rows, keys[0]
    )
    merged_df = combine(spread_in_order(rows, *keys)).withColumn(
        _RANGE_COLUMN, _find_range_start(keys[0], range_starts)
    )
    store.replace_folders(
        name,
        merged_df.sortWithinPartitions(_RANGE_COLUMN, *keys),
        _RANGE_COLUMN,
        affected_paths,
    )


def upsert(
    store: TableStore, name: str, batch_df: DataFrame, keys: Sequence[str]
) -> None:
    """Insert or replace rows by key. The batch must have one row per key."""

    def prefer_new(rows: DataFrame) -> DataFrame:
        return deduplicate_keep_last(
            rows.fillna({"is_new": False}), keys, ["is_new"]
        ).drop("is_new")

    merge(store, name, batch_df.withColumn("is_new", lit(True)), keys, prefer_new)


def _get_range_partitions(store: TableStore, name: str) -> dict[int, str]:
    """Return the table's partition paths, keyed by range start."""
    paths = store.tables[name].paths if name in store else []
    return {int(path.rpartition("=")[2]): path for path in paths}


def _find_range_start(key: str, range_starts: Sequence[int]) -> Column:
    """Binary search the sorted `range_starts` for the largest value not exceeding the key."""
    if len(range_starts) == 1:
        return lit(range_starts[0]).cast("bigint")
    bounds = lit(",".join(map(str, range_starts)))
    bounds = split(bounds, ",").cast("array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(range_starts).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= col(key), index + step).otherwise(
            index
        )

    return get(bounds, aggregate(steps, lit(0), advance))


def _find_affected_partitions(
    partitions: dict[int, str], batch_df: DataFrame, key: str
) -> list[str]:
    if len(partitions) <= 1:
        return list(partitions.values())
    affected_starts = (
        batch_df.select(_find_range_start(key, sorted({_MIN_KEY, *partitions})))
        .distinct()
        .collect()
    )
    return [partitions[start] for (start,) in affected_starts if start in partitions]


def _split_oversized_ranges(
    range_starts: list[int], rows: DataFrame, key: str
) -> list[int]:
    """Return the range starts, adding split points where a partition would exceed the row limit."""
    row_count = rows.count()
    max_rows = FOLDER_ROWS * max(len(range_starts), math.sqrt(row_count / FOLDER_ROWS))
    if row_count <= max_rows:
        return range_starts
    range_start = _find_range_start(key, range_starts)
    oversized_ranges = dict(
        rows.groupBy(range_start).count().filter(col("count") > max_rows).collect()
    )
    num_partitions = math.ceil(sum(oversized_ranges.values()) / max_rows)
    if not num_partitions:
        return range_starts
    split_points = percentile_approx(
        key, [i / num_partitions for i in range(1, num_partitions)]
    )
    return sorted(
        {
            *range_starts,
            *rows.filter(range_start.isin(*oversized_ranges))
            .agg(split_points)
            .first()[0],
        }
    )
