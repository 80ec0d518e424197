"""Test reports on synthetic data against hand-calculated results, without reference SQL."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.datasets import add_row_numbers, write_tables
from tillbook.analytics.queries import product_sales_gaps, revenue_cube
from tillbook.analytics.retention import second_purchase_curve
from tillbook.discovery import find_queries

MARCH_2014, MARCH, APRIL, JUNE = date(2014, 3, 1), *(
    date(2015, month, 1) for month in (3, 4, 6)
)
JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)

# (invoice, date, customer, product, quantity, amount). Customer 9 and product 99 are orphan keys.
SALES = [
    (1, MARCH_2014, 1, 10, 4, 8),
    (1, MARCH_2014, 1, 11, 1, 4),
    (1, MARCH_2014, 1, 12, 1, 5),
    (2, MARCH, 1, 10, 1, 4),
    (3, MARCH + timedelta(6), 2, 11, 4, 16),
    (4, MARCH + timedelta(7), 2, 11, -1, -4),
    (5, APRIL, 9, 99, 1, 7),
    (6, JUNE, 1, 10, 3, 6),
    (6, JUNE, 1, 12, 1, 10),
]
FISHER_INDEX = ((4 * 4 + 4 * 1) / 12 * 20 / (2 * 1 + 4 * 4)) ** 0.5

EXPECTED_RESULTS = {
    "analytics.return_rates": [
        (MARCH_2014, "Tea", 17, 0, 0.0),
        (MARCH, "Tea", 20, 4, 0.2),
        (APRIL, None, 7, 0, 0.0),
        (JUNE, "Tea", 16, 0, 0.0),
    ],
    "analytics.like_for_like_products": [
        ("Tea", 3, 2, 12, 16, 5, 0, 1 / 3),
        ("Tea", 6, 0, 0, 0, 0, 16, None),
    ],
    "analytics.rolling_active_customers": [
        (MARCH_2014, 1, 1, 1, 1),
        (MARCH, 1, 1, 1, 1),
        (MARCH + timedelta(6), 1, 2, 2, 2),
        (MARCH + timedelta(7), 1, 1, 2, 2),
        (APRIL, 1, 1, 2, 3),
        (JUNE, 1, 1, 1, 3),
    ],
    "analytics.category_price_index": [
        ("Tea", MARCH_2014, 0, 17, 1.0, 100.0, 17.0),
        ("Tea", MARCH, 2, 20, FISHER_INDEX, 100 * FISHER_INDEX, 20 / FISHER_INDEX),
        ("Tea", JUNE, 1, 16, 0.5, 50 * FISHER_INDEX, 32 / FISHER_INDEX),
    ],
    # Tea goes from 6 units (revenue 17) to 8 units (revenue 32, or 25 at prior-year prices).
    "analytics.revenue_bridge": [
        ("Tea", 17, 17 / 3, 25 - 17 * 8 / 6, 7.0, 0, 32),
        (None, 0, 0.0, 0.0, 0.0, 7, 7),
    ],
    "drilldowns.revenue_by_month_and_year": [
        (3, 17, 16, 0),
        (4, 0, 7, 0),
        (6, 0, 16, 0),
    ],
    "quality.dq_missing_keys": [
        ("purchases -> customers", 9, 1),
        ("purchases -> products", 99, 1),
        ("invoices -> products", 99, 1),
    ],
    "quality.dq_label_variants": [("category", " TEA", 1, "Tea")],
    "quality.dq_arrival_delays": [(1, 2, 2 / 3), (30, 1, 1.0)],
    "warehouse.revenue_by_type_as_of": [
        (JANUARY, "private", "wholesaler", 52),
        (FEBRUARY, "wholesaler", "wholesaler", 20),
    ],
    "warehouse.revenue_restatement": [(date(2016, 1, 4), 2, 2, 30, 52, 22)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    day = date(2016, 1, 4)
    next_day = datetime(2016, 1, 5)
    late_load_at = datetime(2016, 2, 3)
    categories = {10: "Tea", 11: "Tea", 12: "Tea", 13: " TEA"}
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_customers=add_row_numbers([(1, "private"), (2, "wholesaler")]),
        raw_products=add_row_numbers(
            (n, "Leaves", category, Decimal(10)) for n, category in categories.items()
        ),
        raw_purchases=[sale[:5] for sale in SALES],
        raw_invoice_items=[
            (n, product_id, units, Decimal(amount))
            for n, _, _, product_id, units, amount in SALES
        ],
        customer_loads=add_row_numbers(
            [
                (datetime(2016, 1, 1), 1, "private"),
                (datetime(2016, 1, 20), 1, "wholesaler"),
            ]
        ),
        # After the period closes, invoice 1 is repriced, 2 moves to February, and 3 first arrives.
        purchase_loads=[
            *((invoice_id, day, 1, 10, 1, next_day) for invoice_id in (1, 2)),
            (2, FEBRUARY, 1, 10, 1, late_load_at),
            (3, day, 1, 10, 1, late_load_at),
        ],
        invoice_item_loads=[
            (invoice_id, 10, 1, Decimal(amount), load_at)
            for load_at, amounts in [
                (next_day, {1: 10, 2: 20}),
                (late_load_at, {1: 12, 3: 40}),
            ]
            for invoice_id, amount in amounts.items()
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, folder, name):
    assert_rows_equal(find_queries()[name](spark, folder), EXPECTED_RESULTS[name])


def test_each_cube_grouping_set_sums_to_total_revenue(spark, folder):
    cube = revenue_cube(spark, folder)
    assert_rows_equal(
        cube.groupBy("subtotal_mask").agg(F.sum("revenue")), [(n, 56) for n in range(8)]
    )
    by_year = cube.filter("subtotal_mask % 4 = 3").select(
        "year", "invoice_count", "customer_count"
    )
    assert_rows_equal(by_year, [(2014, 1, 1), (2015, 5, 3), (None, 6, 3)])


def test_sales_gaps_reports_only_true_stockouts(spark, tmp_path):
    """The shop is closed from day 200 to day 219, which must not count as a stockout."""
    open_days = [day for day in range(365) if not 200 <= day < 220]
    sale_days_by_product = {
        1: [day for day in open_days if not 50 <= day < 60] * 3,
        2: range(100),
        3: [0, 364],
        4: [10, 11],
        5: open_days[::30],
        6: open_days * 20,
    }
    start = date(2015, 1, 1)
    lines = [
        (start + timedelta(day), 1, n, 1)
        for n, days in sale_days_by_product.items()
        for day in days
    ]
    lines.append((start + timedelta(55), 1, 1, -1))
    gaps = product_sales_gaps(
        spark, write_tables(tmp_path, outlet_purchases=add_row_numbers(lines))
    )
    expected = [
        (1, start + timedelta(50), 10, False),
        (2, start + timedelta(100), 265, True),
    ]
    assert_rows_equal(gaps.drop("missed_sales", "surprise"), expected)


def test_second_purchase_curve_censors_customers_at_end_of_observation(spark):
    purchase_days = {1: [0, 0, 2, 10], 2: [0, 6], 3: [0], 4: [7, 7], 5: [8], 6: [3]}
    rows = [
        (customer_id, JUNE + timedelta(day))
        for customer_id, days in purchase_days.items()
        for day in days
    ]
    purchases = spark.createDataFrame(rows, "customer_id long, invoice_date date")
    customer_rows = [
        (customer_id, "private" if customer_id < 6 else "odd")
        for customer_id in purchase_days
    ]
    customers = spark.createDataFrame(
        customer_rows, "customer_id long, customer_type string"
    )
    expected = [
        ("private", 2, 1, 1, 5, 0.2),
        ("private", 3, 0, 1, 3, 0.2),
        ("private", 6, 1, 0, 2, 0.6),
        ("private", 10, 0, 1, 1, 0.6),
        (None, 7, 0, 1, 1, 0.0),
    ]
    assert_rows_equal(second_purchase_curve(purchases, customers), expected)
