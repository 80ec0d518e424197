"""Product co-occurrence: frequent pairs, frequent itemsets and affinity groups.

A basket is the set of products bought in a positive quantity on one invoice. Baskets of every size
are included, and all results are exact.
"""

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    zeroifnull,
)

from tillbook.functions.money import safe_divide
from tillbook.functions.nulls import all_not_null
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.joins import join_dimension
from tillbook.retail import LINE_KEY
from tillbook.session import create_literal_df
from tillbook.sources.scratch import materialize


def _get_basket_items(purchases: DataFrame) -> DataFrame:
    valid_purchases = purchases.filter(all_not_null(LINE_KEY) & (col("quantity") > 0))
    return materialize(
        valid_purchases.select(*LINE_KEY).toDF("basket", "item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def _count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(count("*").alias("baskets"))


def _count_item_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    pairs = find_frequent_pairs(basket_items, min_baskets)
    for side in ("a", "b"):
        pairs = join_dimension(
            pairs,
            _count_baskets_per_item(basket_items).toDF(side, f"baskets_{side}"),
            side,
        )
    return pairs


def product_pairs(purchases: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least `min_baskets` baskets, with confidence both ways and lift."""
    basket_items = _get_basket_items(purchases)
    confidence = safe_divide("together", "baskets_a")
    return _count_item_pairs(basket_items, min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("together").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence_ab"),
        safe_divide("together", "baskets_b").alias("confidence_ba"),
        (confidence * _count_baskets(basket_items) / col("baskets_b")).alias("lift"),
    )


def affinity_groups(
    purchases: DataFrame, min_baskets: int = 3, one_in: int = 10
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products have an edge if they share at least `min_baskets` baskets and their Jaccard
    similarity is at least 1 / `one_in`. Each group is identified by its smallest product id.
    """
    basket_items = _get_basket_items(purchases)
    union_size = col("baskets_a") + col("baskets_b") - col("together")
    meets_min_similarity = col("together") * one_in >= union_size
    edges = materialize(
        _count_item_pairs(basket_items, min_baskets)
        .filter(meets_min_similarity)
        .select("a", "b")
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    connected_nodes = join_dimension(components, component_sizes, "component").join(
        degrees, "node"
    )
    products = basket_items.select(col("item").alias("node")).distinct()
    return products.join(connected_nodes, "node", "left").select(
        col("node").alias("product_id"),
        coalesce("component", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
        zeroifnull("count").alias("link_count"),
    )


def frequent_itemsets(
    purchases: DataFrame, min_baskets: int = 10, min_support: Decimal | float = 0.002
) -> DataFrame:
    """Find all itemsets of two or more products that meet both `min_baskets` and `min_support`.

    Products below this threshold are pruned before baskets are collected into arrays. At most
    (mean basket size / `min_support`) products remain, regardless of catalogue or order size.
    """
    basket_items = _get_basket_items(purchases)
    total_baskets = _count_baskets(basket_items)
    min_count = max(
        min_baskets, math.ceil(Decimal(str(min_support)) * total_baskets), 1
    )
    frequent_items = materialize(
        _count_baskets_per_item(basket_items).filter(col("baskets") >= min_count)
    )
    baskets = materialize(
        join_dimension(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter(size("items") >= 2)
        .select("items")
    )
    if (basket_count := baskets.count()) >= min_count:
        # FPGrowth rounds its count threshold up, so subtract 0.5 to get exactly `min_count`.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    else:
        itemsets = create_literal_df(
            purchases.sparkSession, [], "items array<bigint>, freq bigint"
        )
    return itemsets.filter(size("items") >= 2).select(
        array_join(array_sort("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        safe_divide("freq", lit(total_baskets)).alias("support"),
    )
