"""Repartitioning with a partition count based on input size.

By default, Spark partially aggregates each input split in a hash table before the shuffle, and
sizes post-shuffle tasks by compressed bytes. With high-cardinality keys, the hash tables on both
sides are many times larger than their input and barely reduce it. Repartitioning by key first moves
aggregation after the shuffle, and more data produces more tasks instead of larger ones.
"""

import math

from pyspark.sql import DataFrame

from tillbook.sources import files
from tillbook.sources.scratch import is_bucketed

# Target on-disk bytes per partition. In Parquet this is nearly a million fact rows.
SHARE_BYTES = 5_000_000

# Above this partition count, shuffle overhead costs more than letting partitions grow and spill.
_MAX_SHARES = 50_000


def share_count(rows: DataFrame, weight: float = 1) -> int | None:
    """Estimate a partition count from input file sizes; None if one suffices or there are no files.

    `weight` scales the estimate for steps that multiply or widen their rows.
    """
    spark = rows.sparkSession
    paths = [] if rows.isStreaming else rows.inputFiles()
    num_partitions = math.ceil(files.estimate_size(spark, paths) * weight / SHARE_BYTES)
    if num_partitions <= 1:
        return None
    return max(min(num_partitions, _MAX_SHARES), spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str, weight: float = 1) -> DataFrame:
    """Hash-partition by `keys` into partitions of bounded size, unless already bucketed by them."""
    if is_bucketed(rows, keys):
        return rows
    num_partitions = share_count(rows, weight)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def spread_in_order(rows: DataFrame, *keys: str, weight: float = 1) -> DataFrame:
    """Like `spread`, but range-partition to keep adjacent keys together. Scans the input twice."""
    num_partitions = share_count(rows, weight)
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else rows.repartitionByRange(*keys)
    )
