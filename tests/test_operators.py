"""Tests that compare the generic operators with brute-force reference results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import find_frequent_pairs
from tillbook.operators.joins import join_dimension, lookup_as_of
from tillbook.operators.ordered import exact_percentile, running_totals
from tillbook.operators.rows import deduplicate_keep_last


@pytest.fixture(scope="module")
def amounts():
    """Return grouped amounts with ties, negative values and values at or near bucket boundaries."""
    rng = random.Random(3)
    offsets = [Decimal(0), Decimal("0.0001"), Decimal("-0.0001"), Decimal("33.5")]
    random_rows = [
        (rng.choice(["a", "b", None]), 100 * rng.randint(-4, 9) + rng.choice(offsets))
        for _ in range(300)
    ]
    return [*random_rows, ("single", Decimal(10**20))]


def create_amounts_df(spark, amounts):
    return spark.createDataFrame(
        [*amounts, ("a", None)], "kind string, amount decimal(38,4)"
    )


@pytest.mark.parametrize("order", [["seq"], ["day", "seq"]])
def test_deduplicate_keeps_entire_latest_row(spark, order):
    latest_rows = [(1, 5, 2, None), (None, 5, 4, "kept")]
    rows = [*latest_rows, (1, None, 1, "older"), (None, 5, 3, "older")]
    df = spark.createDataFrame(rows, "id int, day int, seq int, text string")
    assert_rows_equal(deduplicate_keep_last(df, ["id"], order), latest_rows)


def test_join_dimension_never_matches_null_keys(spark):
    fact_df = spark.createDataFrame(
        [("x", 1), ("y", 2), ("z", None)], "name string, id int"
    )
    dim_df = spark.createDataFrame([(1, "one"), (None, "none")], "id int, label string")
    expected = [("x", 1, "one"), ("y", 2, None), ("z", None, None)]
    assert_rows_equal(join_dimension(fact_df, dim_df, "id"), expected)
    assert_rows_equal(
        join_dimension(fact_df, dim_df, "id", "left_anti"), [("y", 2), ("z", None)]
    )


def test_lookup_as_of_includes_same_day_events_and_null_values(spark):
    events_df = spark.createDataFrame(
        [(1, 2, 20), (1, 4, None), (2, 0, 9)], "id int, day int, v int"
    )
    expected = [
        (1, 1, None),
        (1, 2, 20),
        (1, 3, 20),
        (1, 5, None),
        (2, 5, 9),
        (3, 5, None),
    ]
    lookup_keys_df = spark.createDataFrame(
        [row[:2] for row in expected] * 2, "id int, day int"
    )
    assert_rows_equal(lookup_as_of(lookup_keys_df, events_df, ["id"], "day"), expected)


@pytest.mark.parametrize("sign", [1, -1])
def test_running_totals(spark, amounts, sign):
    def sum_where(group, predicate):
        return sum(
            amount for key, amount in amounts if key == group and predicate(amount)
        )

    expected = [
        (
            group,
            value,
            sum_where(group, lambda amount: amount == value),
            sum_where(group, lambda amount: sign * amount <= sign * value),
            sum_where(group, lambda amount: True),
        )
        for group, value in set(amounts)
    ]
    result_df = running_totals(
        create_amounts_df(spark, amounts),
        ["kind"],
        "amount",
        {"s": F.sum("amount")},
        descending=sign < 0,
    )
    assert_rows_equal(
        result_df.select("kind", "amount", "s", "s_running", "s_total"), expected
    )


@pytest.mark.parametrize("fraction", [0, 0.5, 0.9, 1])
def test_exact_percentile(spark, amounts, fraction):
    expected = [
        (
            group,
            np.quantile(
                [float(amount) for key, amount in amounts if key == group], fraction
            ),
        )
        for group in dict(amounts)
    ]
    result_df = exact_percentile(
        create_amounts_df(spark, amounts), ["kind"], "amount", fraction
    )
    assert_rows_equal(result_df.select("kind", "percentile"), expected)


@pytest.mark.parametrize("min_count", [1, 2, 3, 5])
def test_frequent_pairs_with_mixed_basket_sizes(spark, min_count):
    rng = random.Random(min_count)
    sizes = [60, 45, 30, 30, *range(1, 14)] + [3] * 60
    baskets = [rng.sample(range(-20, 40), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, "basket long, item long"), min_count, 4
    )
    assert_rows_equal(
        pairs_df, [(*pair, n) for pair, n in pair_counts.items() if n >= min_count]
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_baskets(spark):
    """Each of the two large baskets would expand to five billion pairs."""
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    small_basket_df = spark.createDataFrame(
        [(9, 5), (9, 6), (9, -1)], "basket long, item long"
    )
    assert_rows_equal(
        find_frequent_pairs(large_baskets_df.union(small_basket_df), 3), [(5, 6, 3)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2100, leaf) for leaf in range(2000, 2200) if leaf != 2100),
        *(tuple(rng.sample(range(-50, 50), 2)) for _ in range(45)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    result_df = connected_components(
        spark.createDataFrame(edges + edges[:3], "a long, b long")
    )
    assert_rows_equal(
        result_df, [(node, min(members)) for node, members in components.items()]
    )
