"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql.functions import add_months, col, lit, when

from tests.compare import database, collect_rows
from tests.datasets import write_tables
from tillbook.estimates import queries, sketches
from tillbook.plain_sql import build_statement

PRODUCTS_SQL = build_statement("cleaning", "clean_products")
VISITS_SQL = (
    "(FROM raw_purchases WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL)"
)


def fetch_exact_results(data_dir, sql):
    return {row[:-1]: row[-1] for row in database(data_dir).sql(sql).fetchall()}


def test_active_customers(spark, data_dir):
    exact_counts = fetch_exact_results(
        data_dir,
        f"""SELECT category, span, count(DISTINCT customer_id)
            FROM (SELECT *, unnest([strftime(invoice_date, '%Y-%m'),
                                    strftime(invoice_date, '%Y'), 'all']) AS span
                  FROM {VISITS_SQL} LEFT JOIN ({PRODUCTS_SQL}) USING (product_id))
            GROUP BY ALL""",
    )
    rows = collect_rows(queries.approx_active_customers(spark, data_dir))
    assert len(rows) == len(exact_counts)
    for *key, estimate in rows:
        assert estimate == pytest.approx(exact_counts[tuple(key)], rel=0.05, abs=2)


def test_month_overlap(spark, data_dir):
    sql = f"SELECT date_trunc('month', invoice_date)::DATE, list(customer_id) FROM {VISITS_SQL}"
    buyers = {
        month: set(ids)
        for (month,), ids in fetch_exact_results(data_dir, f"{sql} GROUP BY 1").items()
    }
    rows = collect_rows(queries.approx_month_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(buyers), 2))
    for month_a, month_b, count_a, count_b, overlap in rows:
        assert count_a == pytest.approx(len(buyers[month_a]), rel=0.05, abs=2)
        assert count_b == pytest.approx(len(buyers[month_b]), rel=0.05, abs=2)
        tolerance = max(2, 0.03 * len(buyers[month_a] | buyers[month_b]))
        assert abs(overlap - len(buyers[month_a] & buyers[month_b])) <= tolerance
        assert 0 <= overlap <= min(count_a, count_b)


def test_frequent_products(spark, data_dir):
    counts = fetch_exact_results(
        data_dir,
        """SELECT date_trunc('month', invoice_date)::DATE, product_id, count(*) FROM raw_purchases
           WHERE invoice_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    )
    monthly_totals = dict.fromkeys((month for month, _ in counts), 0)
    for (month, _), count in counts.items():
        monthly_totals[month] += count
    rows = collect_rows(queries.approx_frequent_products(spark, data_dir))
    assert {row[:2] for row in rows} >= {
        k for k, n in counts.items() if n >= 0.01 * monthly_totals[k[0]]
    }
    for month, product, month_row_count, estimate in rows:
        assert month_row_count == monthly_totals[month]
        assert counts[month, product] >= 0.008 * month_row_count
        assert abs(estimate - counts[month, product]) <= 0.002 * month_row_count


def assert_percentiles_within_tolerance(spark, data_dir):
    lines_sql = build_statement("cleaning", "rolled_up_invoices")
    amounts_by_category = fetch_exact_results(
        data_dir,
        f"""SELECT category, list(line_total ORDER BY line_total)
            FROM ({lines_sql}) LEFT JOIN ({PRODUCTS_SQL}) USING (product_id) GROUP BY 1""",
    )
    rows = collect_rows(queries.approx_revenue_percentiles(spark, data_dir))
    assert len(rows) == 3 * len(amounts_by_category)
    for category, pct, count, estimate in rows:
        values = amounts_by_category[(category,)]
        assert count == len(values) and estimate in values
        assert bisect_right(values, estimate) >= (pct / 100 - 0.005) * count
        assert bisect_left(values, estimate) <= (pct / 100 + 0.005) * count


def test_percentiles(spark, data_dir):
    assert_percentiles_within_tolerance(spark, data_dir)


def test_percentiles_preserve_decimal_precision(spark, tmp_path):
    invoice_items = [(n, 1, 1, Decimal(f"9876543210987{n}.1237")) for n in range(10)]
    assert_percentiles_within_tolerance(
        spark, write_tables(tmp_path, raw_invoice_items=invoice_items)
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    """Use two months of 300,000 buyers with an overlap of 100,000; one of many products has 1% of rows."""
    row_id = col("id")
    purchases_df = spark.range(600_000).select(
        when(row_id < 300_000, row_id).otherwise(row_id - 100_000).alias("customer_id"),
        add_months(lit(date(2015, 1, 9)), (row_id >= 300_000).cast("int")).alias(
            "invoice_date"
        ),
        when(row_id % 100 == 0, -1).otherwise(row_id).alias("product_id"),
    )
    ((_, _, count_a, count_b, overlap),) = collect_rows(
        sketches.estimate_month_overlap(purchases_df)
    )
    assert [count_a, count_b] == pytest.approx([300_000] * 2, rel=0.03)
    assert overlap == pytest.approx(100_000, abs=0.02 * 500_000)

    products_df = spark.createDataFrame([], "product_id bigint, category string")
    monthly_sketches_df = sketches.customer_sketches(purchases_df, products_df)
    assert max(len(sketch) for *_, sketch in collect_rows(monthly_sketches_df)) < 17_000
    estimates = {
        span: estimate
        for _, span, estimate in collect_rows(
            sketches.active_customers(monthly_sketches_df)
        )
    }
    assert estimates["all"] == estimates["2015"] == pytest.approx(500_000, rel=0.03)

    heavy_hitters = collect_rows(sketches.estimate_frequent_products(purchases_df))
    assert [row[1:] for row in heavy_hitters] == [
        (-1, 300_000, pytest.approx(3000, abs=300))
    ] * 2
