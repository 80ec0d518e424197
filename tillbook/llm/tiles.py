"""Pairwise comparison of rows within a bucket, in tasks of bounded size.

A bucket that is too large for one task is hash-partitioned into *blocks*, and a *tile* is a pair of
blocks. Row pairs are generated only inside a tile's task, which returns a few values per row.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.corpus import checkpoint_step
from tillbook.operators.joins import join_dimension


def find_oversized_buckets(
    df: DataFrame, keys: Sequence[str], row_load: Column
) -> DataFrame:
    """Return buckets that need multiple `blocks`; `row_load` is a row's fraction of a block."""
    block_counts = df.groupBy(*keys).agg(ceil(F.sum(row_load)).alias("blocks"))
    return checkpoint_step(block_counts.filter("blocks > 1"))


def assign_blocks(
    df: DataFrame, oversized_buckets: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add each row's `block` and its bucket's number of `blocks`."""
    with_block_counts = join_dimension(df, oversized_buckets, keys).fillna(
        {"blocks": 1}
    )
    return with_block_counts.withColumn("block", pmod(xxhash64(id_col), "blocks"))


def assign_blocks_by_component(
    df: DataFrame,
    oversized_buckets: DataFrame,
    keys: Sequence[str],
    id_col: str,
    row_load: Column,
) -> DataFrame:
    """Add each row's `block` and the `partners` to compare it with, based on its `component`.

    Rows in the same component do not need to be compared, so the largest component of an oversized
    bucket gets dedicated blocks that are paired only with the blocks of the remaining rows. An
    oversized bucket with a single component needs no comparisons, and one with only a few rows
    outside its largest component needs a single pass.
    """
    oversized_rows = join_dimension(df, oversized_buckets, keys, "left_semi")
    component_loads = oversized_rows.groupBy(*keys, "component").agg(
        F.sum(row_load).alias("load")
    )
    layout = component_loads.groupBy(*keys).agg(
        max_by("component", struct("load", "component")).alias("largest"),
        ceil(F.max("load")).alias("settled"),
        ceil(F.sum("load") - F.max("load")).alias("open"),
    )
    with_layout = join_dimension(df, checkpoint_step(layout), keys).fillna(
        {"settled": 0, "open": 1}
    )
    in_largest_component = col("component") == col("largest")
    row_hash = xxhash64(id_col)
    dedicated_block = col("open") + pmod(row_hash, "settled")
    partner_count = col("open") + when(in_largest_component, 0).otherwise(
        col("settled")
    )
    return with_layout.filter("open > 0").select(
        *df.columns,
        when(in_largest_component, dedicated_block)
        .otherwise(pmod(row_hash, "open"))
        .alias("block"),
        sequence(lit(0), partner_count - 1).alias("partners"),
    )


def compare_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    compare_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Pair each row's `block` with every block in `partners` and run `compare_fn` on each tile.

    `compare_fn(tile, left, right)` receives a tile's rows and the row indices of its two blocks.
    It should compare each left row with every right row that has a greater index.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        block_ids = tile["block"].to_numpy()
        row_indices = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("left", "right")
        )
        return compare_fn(tile, *row_indices)

    paired = df.withColumn("partner", explode("partners"))
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    tiles = (
        paired.withColumns(tile_keys)
        .drop("partner", "partners")
        .groupBy(*keys, *tile_keys)
    )
    return tiles.applyInArrow(compare_tile, schema)
