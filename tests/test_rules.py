"""Boundary tests for the cleaning rules and analytics, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.datasets import add_row_numbers, write_tables
from tillbook.analytics import queries as analytics
from tillbook.cleaning import queries as cleaning
from tillbook.cleaning.tables import clean
from tillbook.drilldowns.periods import revenue_by_month_and_year
from tillbook.quality import queries as quality
from tillbook.retail import RetailTables
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_extract

DAY = date(2015, 12, 31)
NEXT_DAY = date(2016, 1, 1)


def write_sales_tables(data_dir, *sales, day=DAY):
    """Write (quantity, amount) sales, using the 1-based index as invoice, customer and product ID."""
    lines = list(enumerate(sales, start=1))
    return write_tables(
        data_dir,
        raw_customers=add_row_numbers((n, "private") for n, _ in lines),
        raw_products=add_row_numbers(
            (n, "Bun", "Bakery & Snacks", None) for n, _ in lines
        ),
        raw_purchases=[(n, day, n, n, quantity) for n, (quantity, _) in lines],
        raw_invoice_items=[
            (n, n, quantity, Decimal(amount)) for n, (quantity, amount) in lines
        ],
    )


def test_deduplication_sums_quantity_of_latest_booking_only(spark, tmp_path):
    rows = [
        *[(1, NEXT_DAY, 5, 7, 2)] * 2,
        (1, NEXT_DAY, 4, 7, 10),
        (1, DAY, 9, 7, 100),
        (1, NEXT_DAY, None, 7, 1000),
        (2, DAY, 5, 7, None),
    ]
    data_dir = write_tables(tmp_path / "data", raw_purchases=rows)
    expected_clean = [(1, 7, NEXT_DAY, 5, 4), (2, 7, DAY, 5, 0)]
    assert_rows_equal(cleaning.clean_purchases(spark, data_dir), expected_clean)

    cleaning.cleaning_control_totals(
        spark, data_dir, rejects_dir=str(tmp_path / "rejects")
    )
    rejects = TableStore(spark, tmp_path / "rejects").read("purchases")
    expected_rejects = [(10, "superseded"), (100, "superseded"), (1000, "null_key")]
    assert_rows_equal(rejects.select("quantity", "outcome"), expected_rejects)


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned = clean(read_extract(spark, awkward_dir))
    priced = cleaned._replace(products=cleaning.priced_products(spark, awkward_dir))
    recleaned = clean(
        RetailTables(*(table.withColumn("row_no", lit(1)) for table in priced))
    )
    for cleaned_df, recleaned_df in zip(cleaned, recleaned):
        assert_dataframes_equal(cleaned_df, recleaned_df)


def test_redated_booking_is_excluded_from_original_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_customers=add_row_numbers([(5, "wholesaler")]),
        raw_purchases=[
            (1, DAY, 5, 7, 100),
            (1, NEXT_DAY, 5, 7, 100),
            (2, DAY, 5, 7, 3),
        ],
    )
    assert_rows_equal(analytics.top_buyers_in_month(spark, data_dir), [(5, 3)])


def test_unit_bounds_are_exclusive_and_ties_break_by_lowest_id(spark, tmp_path):
    data_dir = write_sales_tables(
        tmp_path, (5, 90), (100, 90), (99, 30), (6, 30), (6, 30)
    )
    top_customers = analytics.top_customers_by_avg_check(spark, data_dir, k=2)
    assert_rows_equal(top_customers, [(3, 30.0, "private"), (4, 30.0, "private")])


def test_spend_uses_unit_price_rounded_to_cents(spark, tmp_path):
    """Three units for 20,000 round to 6,666.67 each, giving a spend of 20,000.01."""
    data_dir = write_sales_tables(tmp_path, (1, 20_000), (3, 20_000), (0, 99_999))
    assert_rows_equal(
        analytics.customers_under_spend(spark, data_dir),
        [(1, "private"), (3, "private")],
    )


@pytest.mark.parametrize(
    "revenues, best_sellers",
    [
        ([50, 20, 20, 10], [1]),
        ([50, 20, 19, 11], [1, 2]),
        ([71, 29], []),
        ([5, -5], []),
    ],
)
def test_pareto_excludes_product_crossing_share_threshold(
    spark, tmp_path, revenues, best_sellers
):
    data_dir = write_sales_tables(tmp_path, *((1, revenue) for revenue in revenues))
    assert_rows_equal(analytics.pareto_products(spark, data_dir), zip(best_sellers))


def test_percentile_is_interpolated(spark, tmp_path):
    data_dir = write_sales_tables(tmp_path, (1, 10), (1, 20), (1, 30), (1, 40))
    assert_rows_equal(
        analytics.top_decile_products(spark, data_dir),
        [("Bakery & Snacks", 4, 40, 37.0)],
    )


def test_month_with_sales_only_in_other_years_is_included(spark, tmp_path):
    data_dir = write_sales_tables(tmp_path, (1, 10), day=NEXT_DAY)
    assert_rows_equal(
        analytics.year_over_year_by_month(spark, data_dir), [(1, 0, 0, None)]
    )
    all_years = revenue_by_month_and_year(spark, data_dir, years=None)
    assert all_years.first().asDict() == {"month": 1, "y2016": 10, "other_years": 0}


def test_load_is_flagged_as_rerun_only_if_identical_to_previous_load(spark, tmp_path):
    a = (1, DAY, 5, 7, 2)
    b = (None, DAY, None, 7, None)
    loads = [[a, a, b], [b, a, a], [a, b, b], [a, a, b], [a, a]]
    rows = [
        (*row, datetime(2016, 1, 1, hour))
        for hour, load in enumerate(loads)
        for row in load
    ]
    report = quality.dq_load_monitor(spark, write_tables(tmp_path, purchase_loads=rows))
    assert_rows_equal(report.filter("is_rerun").select(F.hour("load_at")), [(1,)])
