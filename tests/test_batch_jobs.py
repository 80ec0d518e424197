"""Tests for the analyst batch and the SQL job against hand-calculated results."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests import shop
from tests.compare import assert_rows_equal, assert_dataframes_equal, collect_rows
from tillbook.cleaning.tables import clean
from tillbook.deliveries.extract import ExtractError, read_delivery
from tillbook.plans import typed_tables
from tillbook.plans.analyst_batch import ANALYSES, run_analyst_batch
from tillbook.plans.stages import checkpoint_stages, read_stage
from tillbook.quality import suite
from tillbook.quality.references import (
    FOREIGN_KEYS,
    OrphanError,
    handle_orphans,
    check_references,
)
from tillbook.sources.catalog import generate_temp_database_name
from tillbook.sources.store import TableStore

DECEMBER_2014 = date(2014, 12, 1)
DECEMBER_2015 = date(2015, 12, 1)

EXPECTED_RESULTS = {
    "top_customers_by_avg_check": [
        (2, 37.5, "wholesaler"),
        (3, 36.0, "wholesaler"),
        (1, 29 / 3, "private"),
    ],
    "top_buyers_in_month": [(2, 20), (3, 13)],
    "month_share_of_year": [
        (2014, 12, 57, 1.0),
        (2015, 1, 17, 1 / 7),
        (2015, 2, 0, 0.0),
        (2015, 12, 102, 6 / 7),
    ],
    "cumulative_new_customers": [
        ("private", DECEMBER_2014, 1, 1),
        ("wholesaler", DECEMBER_2014, 1, 1),
        ("wholesaler", DECEMBER_2015, 1, 2),
    ],
    "year_over_year_by_month": [(1, 0, 5, None), (12, 57, 70, 13 / 57)],
    "top_decile_products": [
        ("Bakery & Snacks", 11, 85, 81.2),
        ("Kitchen", 12, 42, 38.0),
    ],
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return read_delivery(spark, shop.deliver(tmp_path_factory.mktemp("shop")))


def test_batch_builds_expected_reports_from_csv(spark, tmp_path):
    result = run_analyst_batch(
        spark, shop.deliver(tmp_path / "in"), str(tmp_path / "out")
    )
    report_store = TableStore(spark, tmp_path / "out" / "reports")
    for name, expected in EXPECTED_RESULTS.items():
        assert_rows_equal(report_store.read(name), expected, in_order=True)
    expected_duplicates = [
        (name, 1, 1) for name in ("customers", "products", "purchases")
    ]
    assert_rows_equal(report_store.read("duplicate_keys"), expected_duplicates)
    assert [
        report_store.read(name).count() for name in ("null_counts", "price_extremes")
    ] == [3, 6]
    invalid_df = result.outputs["clean_invoices"].filter("price_flag = 'invalid'")
    assert_rows_equal(
        invalid_df.select("invoice_id", "product_id"), [(102, 12), (104, 13), (106, 12)]
    )


def test_batch_continues_after_quality_warnings_and_failed_analysis(
    spark, raw, tmp_path, caplog
):
    analyses = {
        "broken": lambda clean, sales: sales.selectExpr(
            "CAST(raise_error('no') AS INT) AS x"
        ),
        "month_share_of_year": ANALYSES["month_share_of_year"],
    }
    without_customers = raw._replace(customers=raw.customers.limit(0))
    run_batch = partial(run_analyst_batch, spark, without_customers, tmp_path, analyses)
    first_totals = collect_rows(run_batch().control_totals())
    second_result = run_batch()
    assert list(second_result.failures) == ["broken"]
    assert_rows_equal(
        second_result.outputs["month_share_of_year"],
        EXPECTED_RESULTS["month_share_of_year"],
    )
    assert_rows_equal(second_result.control_totals(), first_totals)
    assert "customers is empty" in caplog.text
    assert "purchases -> customers: 9 rows refer to 4 unlisted ids" in caplog.text


def test_batch_aborts_on_unreadable_source(spark, tmp_path):
    input_dir = shop.deliver(tmp_path / "in", without=["customers.csv"])
    with pytest.raises(ExtractError):
        run_analyst_batch(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_checkpoints_preserve_values_and_are_replaced_on_rerun(spark, raw, tmp_path):
    table_dirs = set()
    for _ in range(2):
        store = TableStore(spark, tmp_path)
        checkpoint_stages(store, raw)
        table_dirs |= set(map(store.folder_of, store.tables))
    assert len(table_dirs) == 2 * 16
    for checkpoint_df, expected_df in zip(
        read_stage(TableStore(spark, tmp_path), "anomaly"), clean(raw)
    ):
        assert_dataframes_equal(checkpoint_df, expected_df)


def test_sql_job_builds_reports_from_typed_tables(spark, raw, tmp_path):
    database = generate_temp_database_name()
    typed_tables.load_typed_tables(spark, clean(raw), tmp_path, database)
    rounded_df = spark.sql(
        f"SELECT price FROM {database}.src_invoices WHERE invoice_id = 108"
    )
    assert rounded_df.dtypes == [("price", "decimal(10,2)")]
    assert collect_rows(rounded_df) == [(Decimal("1.67"),)]

    # Customer 1 spends exactly the threshold: 12 + 12 + 3 * 1.67.
    reports_df = typed_tables.build_standard_reports(spark, database, threshold=29.01)
    half = Decimal("0.5")
    assert_rows_equal(
        reports_df,
        [
            ("retention", "2014-12", 2, 1),
            ("retention", "2015-01", 1, half),
            ("retention", "2015-12", 1, half),
            *(("under_spend", customer_id, None, None) for customer_id in "145"),
            ("pareto", "11", None, None),
        ],
    )


def test_reload_overwrites_tables_and_cascades_rejections(spark, raw, tmp_path):
    database = generate_temp_database_name()
    clean_tables = clean(raw)
    duplicated_df = clean_tables.customers.union(
        clean_tables.customers.filter("customer_id = 4")
    )
    for tables in (clean_tables, clean_tables._replace(customers=duplicated_df)):
        store = typed_tables.load_typed_tables(spark, tables, tmp_path, database)
    assert_rows_equal(
        store.read("dim_customers_refused"), [(4, None, ["duplicate_key"])] * 2
    )
    rejected_df = store.read("src_purchases_refused").select(
        "invoice_id", "broken_rules"
    )
    assert_rows_equal(rejected_df, [(106, ["customer_reference"])])
    assert spark.table(f"{database}.src_purchases").count() == 8


@pytest.mark.parametrize("relation", FOREIGN_KEYS)
def test_foreign_key_checks_fail_independently(raw, relation):
    tables = clean(raw)
    fact_table, foreign_key, _ = FOREIGN_KEYS[relation]
    fact_df = tables.named()[fact_table]
    tables_with_orphans = tables._replace(
        **{fact_table: fact_df.withColumn(foreign_key, -fact_df[foreign_key])}
    )
    results = check_references(tables_with_orphans).collect()
    assert [result.relation for result in results if not result.passed] == [relation]
    handle_orphans(results, "warn")
    with pytest.raises(OrphanError, match=relation):
        handle_orphans(results, "fail")


def test_runs_user_defined_data_tests(raw):
    tests = [
        suite.custom("purchases", "quantity", fails_when="quantity = 0"),
        suite.unique("purchases", "invoice_id", "product_id"),
        suite.relationship("invoices", "invoice_id", "purchases"),
    ]
    expected = [
        ("purchases", "quantity", "custom", 1, False),
        ("purchases", "invoice_id, product_id", "unique", 4, False),
        ("invoices", "invoice_id", "relationship", 0, True),
    ]
    assert_rows_equal(suite.run_tests(raw.named(), tests), expected)
