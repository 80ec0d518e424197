"""Tests that decimal expressions match exact fractions, even where doubles lose precision."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tillbook.functions import money

EDGE_LINES = [
    ("2.10", 3),
    ("-2.10", -3),
    ("2.1001", 3),
    ("0.005", 1),
    ("-0.015", 3),
    ("0.0149", 3),
    ("0", 5),
    ("5", 0),
    ("4999999999.9999", 10**12),
    ("5000000000", 10**12),
    ("99999999999999.9999", 1),
    ("3000000000000000000.015", 3),
    ("-3000000000000000000.0149", 3),
    ("3000000000000000000", 0),
    ("4999999999999999.9999", 10**18),
    ("99999999999999.9999", 2**63 - 1),
    ("99999999999999.9999", 2**63 - 2),
    ("0.0001", 2**63 - 1),
    ("0.0001", 2**63 - 2),
    ("-0.0001", -(2**63)),
]


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(1)
    random_rows = [
        (Decimal(rng.randint(-900, 900)) / 200, rng.randint(-8, 8)) for _ in range(500)
    ]
    rows = [(Decimal(total), quantity) for total, quantity in EDGE_LINES] + random_rows
    return spark.createDataFrame(rows, "line_total decimal(38,4), quantity bigint")


def expected_unit_price(total, quantity):
    return Fraction(total) / quantity if quantity else None


def test_unit_price_in_cents_rounds_half_away_from_zero(lines):
    for total, quantity, rounded_price in collect_rows(
        lines.withColumn("c", money.unit_price_in_cents())
    ):
        if price := expected_unit_price(total, quantity):
            assert rounded_price * 100 == int(abs(price) * 100 + Fraction(1, 2)) * (
                price / abs(price)
            )
        else:
            assert rounded_price == price


def test_price_flag_is_exact(lines):
    for total, quantity, flag in collect_rows(
        lines.withColumn("f", money.price_flag(money.decimal_literal(0.7)))
    ):
        is_valid = 0 < (expected_unit_price(total, quantity) or 0) <= Fraction(7, 10)
        assert flag == ("valid" if is_valid else "invalid")


def test_quotient_sort_key_preserves_exact_order_and_ties(lines):
    keyed_df = lines.filter("quantity <> 0").withColumn(
        "k", money.quotient_sort_key(*lines.columns)
    )
    prices = [
        expected_unit_price(*row)
        for row in collect_rows(keyed_df.orderBy("k").drop("k"))
    ]
    assert prices == sorted(prices)
    assert keyed_df.select("k").distinct().count() == len(set(prices))


def test_share_limit_is_inclusive_and_respects_signs(spark):
    cases = [
        (7, 10, True),
        (8, 10, False),
        (-7, -10, True),
        (-8, -10, False),
        (0, 0, False),
    ]
    shares_df = spark.createDataFrame(
        [case[:2] for case in cases], "part int, whole int"
    )
    assert_rows_equal(
        shares_df.withColumn("ok", money.share_at_most("part", "whole", 0.7)), cases
    )


def test_rounded_share_rounds_half_up(spark):
    cases = [
        (1, 8, Decimal("0.13")),
        (29, 200, Decimal("0.15")),
        (1, 201, 0),
        (3, 3, 1),
    ]
    shares_df = spark.createDataFrame(
        [case[:2] for case in cases], "part bigint, whole bigint"
    )
    assert_rows_equal(
        shares_df.withColumn("share", money.rounded_share("part", "whole")), cases
    )
