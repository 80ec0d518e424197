"""Exact co-occurrence counts for frequent item pairs, without exploding very large baskets.

A basket of n items yields about n * n / 2 pairs, and a bulk order may contain the whole catalogue.
However, two items that share `min_count` baskets still share one after each defers its
`min_count - 1` largest baskets, because the smallest shared basket is never deferred. This is the
prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006). Candidate pairs are generated only from
the remaining baskets, and the deferred baskets are looked up to complete the candidates' counts.

Infrequent items are dropped before pairing. Any large basket that remains is split into tiles of
bounded size, which are distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name, top_k_per_group
from tillbook.operators.shares import spread
from tillbook.sources.scratch import materialize


def find_frequent_pairs(
    basket_items: DataFrame,
    min_count: int,
    block_size: int = 128,
    marks: Sequence[str] = (),
) -> DataFrame:
    """Return the item pairs `a < b` that share at least `min_count` baskets, counted in `together`.

    `basket_items` must have distinct, non-null (`basket`, `item`) rows and is scanned several
    times. Baskets with more than `block_size` items are treated as large. `marks` names additional
    boolean flag columns. Each is returned as the number of baskets in which both items are flagged,
    so subsets are counted in the same pass.
    """
    large_baskets = materialize(
        _compute_basket_sizes(basket_items).filter(col("size") > block_size)
    )
    large_basket_items = materialize(
        join_dimension(basket_items, large_baskets, "basket", "inner")
    )
    deferred = materialize(
        top_k_per_group(
            large_basket_items, ["item"], [desc("size"), "basket"], min_count - 1
        )
        .groupBy("item")
        .agg(
            collect_list("basket").alias("aside"),
            *(
                collect_list(when(col(flag), col("basket"))).alias(flag)
                for flag in marks
            ),
        )
    )
    is_deferred = coalesce(array_contains("aside", col("basket")), lit(False))
    non_deferred = join_dimension(
        large_basket_items, deferred.drop(*marks), "item"
    ).filter(~is_deferred)
    retained = materialize(non_deferred.select("basket", "item", *marks))
    prefix_items = union_by_name(
        [
            join_dimension(basket_items, large_baskets, "basket", "left_anti"),
            join_dimension(retained, _compute_basket_sizes(retained), "basket"),
        ]
    )
    frequent_items = materialize(
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_count)
        .join(deferred, "item", "left")
        .select("item", zeroifnull(array_size("aside")).alias("spare"))
    )

    # A pair can only be undercounted here if both items have deferred baskets.
    num_deferred_a = col("spare_a")
    num_deferred_b = col("spare_b")
    max_uncounted = when(
        least(num_deferred_a, num_deferred_b) > 0, num_deferred_a + num_deferred_b
    ).otherwise(0)
    candidates = (
        _generate_tiled_pairs(
            join_dimension(prefix_items, frequent_items, "item", "inner"),
            block_size,
            marks,
        )
        .groupBy("a", "b")
        .agg(
            count("*").alias("together"),
            *(
                count_if(col(f"{flag}_a") & col(f"{flag}_b")).alias(flag)
                for flag in marks
            ),
            F.max(max_uncounted).alias("uncounted"),
        )
        .filter(col("together") + col("uncounted") >= min_count)
    )
    return _add_deferred_counts(candidates, deferred, retained, min_count, marks)


def _compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _generate_tiled_pairs(
    basket_items: DataFrame, block_size: int, marks: Sequence[str]
) -> DataFrame:
    """Hash each basket's items into blocks and self-join within each tile (block pair `i <= j`)."""
    num_blocks = coalesce(ceil(col("size") / block_size), lit(1))
    own_block = col("own")
    other_block = col("other")
    tile_keys = ["basket", "i", "j"]
    tiled_items = (
        basket_items.withColumn("own", pmod(xxhash64("item"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"i": least(own_block, other_block), "j": greatest(own_block, other_block)}
        )
        .select(*tile_keys, "item", own_block, "spare", *marks)
    )
    tiled_items = spread(tiled_items, *tile_keys, weight=4)
    left, right = (
        tiled_items.toDF(
            *tile_keys, side, *(f"{name}_{side}" for name in ("block", "spare", *marks))
        )
        for side in "ab"
    )
    belongs_to_tile = (col("i") == col("j")) | (col("block_a") != col("block_b"))
    return left.join(right.hint("merge"), tile_keys).filter(
        (col("a") < col("b")) & belongs_to_tile
    )


def _add_deferred_counts(
    candidates: DataFrame,
    deferred: DataFrame,
    retained: DataFrame,
    min_count: int,
    marks: Sequence[str],
) -> DataFrame:
    """Add shared baskets deferred by one or both items to the counts, then apply `min_count`."""
    for side in ("a", "b"):
        array_cols = (f"{name}_{side}" for name in ("aside", *marks))
        candidates = join_dimension(candidates, deferred.toDF(side, *array_cols), side)

    def get_baskets_to_probe(other_deferred_col: str, deferred_col: str) -> Column:
        # An item below the deferral limit has no retained large baskets.
        is_at_limit = array_size(other_deferred_col) == min_count - 1
        return coalesce(
            when(is_at_limit, array_except(deferred_col, other_deferred_col)), array()
        )

    def count_shared(name: str) -> Column:
        return zeroifnull(array_size(array_intersect(f"{name}_a", f"{name}_b")))

    def get_deferred_flag(flag: str) -> Column:
        flagged_a, flagged_b = (
            array_contains(f"{flag}_{side}", col("basket")) for side in "ab"
        )
        return (flagged_a | flagged_b).alias(f"{flag}_aside")

    def count_flagged(flag: str) -> Column:
        both_flagged = col(f"{flag}_aside") & col(f"{flag}_kept")
        return (F.max(flag) + count_if(both_flagged)).alias(flag)

    pair_count = col("together")
    probe_baskets = concat(
        get_baskets_to_probe("aside_a", "aside_b"),
        get_baskets_to_probe("aside_b", "aside_a"),
    )
    probe_item = when(array_contains("aside_a", col("basket")), col("b")).otherwise(
        col("a")
    )
    probes = (
        candidates.withColumns(
            {"together": pair_count + count_shared("aside"), "unknown": probe_baskets}
        )
        .withColumns({flag: col(flag) + count_shared(flag) for flag in marks})
        .filter(pair_count + array_size("unknown") >= min_count)
        .withColumn("basket", explode_outer("unknown"))
        .select(
            "a",
            "b",
            pair_count,
            *marks,
            "basket",
            probe_item.alias("item"),
            *map(get_deferred_flag, marks),
        )
    )
    retained_lookup = retained.toDF(
        "basket", "item", *(f"{flag}_kept" for flag in marks)
    )
    return (
        join_dimension(
            probes, retained_lookup.withColumn("found", lit(True)), ["basket", "item"]
        )
        .groupBy("a", "b")
        .agg(
            (F.max(pair_count) + count("found")).alias("together"),
            *map(count_flagged, marks),
        )
        .filter(pair_count >= min_count)
    )
