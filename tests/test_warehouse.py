"""Test that incremental loads match a full build regardless of batching, order, replay or crashes."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import every, to_date

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    get_reference_sql,
)
from tests.datasets import load_time_filter, add_row_numbers, write_tables
from tests.faults import crash_at_commit
from tests.plans import get_query_plan, recorded_plans
from tillbook.retail import RetailTables
from tillbook.sources import merge
from tillbook.sources.catalog import generate_temp_database_name
from tillbook.sources.store import TableStore
from tillbook.sources.tables import LOAD_TABLES, SCHEMAS, read_extract, read_loads
from tillbook.warehouse import build, facts, load_tests, product_revenue, queries, star
from tillbook.warehouse.history import CUSTOMERS, PRODUCTS, track_dimension


@pytest.fixture(autouse=True)
def tables_of_many_folders(monkeypatch):
    """Split the small test tables across folders, since a merge rewrites each folder in full."""
    monkeypatch.setattr(merge, "FOLDER_ROWS", 20)


def test_warehouse_handles_out_of_order_loads_replay_and_crash(
    spark, awkward_dir, tmp_path
):
    loads = read_loads(spark, awkward_dir)
    database = generate_temp_database_name()
    initial_loads = RetailTables(
        *(table.filter(~load_time_filter(2, 5)) for table in loads)
    )
    version = build.apply_loads(spark, initial_loads, tmp_path, database).version
    with crash_at_commit():
        build.apply_loads(spark, loads, tmp_path, database)
    assert TableStore(spark, tmp_path).version == version
    build.apply_loads(spark, loads, tmp_path, database)
    store = build.apply_loads(spark, loads, tmp_path, database)
    assert store.version == version + 1

    for result, query in [
        (star.build_monthly_summary(spark, database), queries.warehouse_build),
        (
            store.read(CUSTOMERS.history).drop("last_seen_at"),
            queries.customer_snapshot_history,
        ),
        (
            store.read(PRODUCTS.history).drop("last_seen_at"),
            queries.product_snapshot_history,
        ),
        (store.read(PRODUCTS.current), queries.product_dim_current),
        (spark.table(f"{database}.test_report"), queries.warehouse_test_report),
    ]:
        assert_matches_sql(result, get_reference_sql(query), awkward_dir)
    for name, source in zip(LOAD_TABLES, loads):
        assert_dataframes_equal(spark.table(f"raw_{name}"), source)
    results_by_kind = (
        spark.table(f"{database}.test_report").groupBy("test_kind").agg(every("passed"))
    )
    failing_kinds = ["not_null", "accepted_values", "relationship", "custom"]
    assert_rows_equal(
        results_by_kind, [("unique", True), *((kind, False) for kind in failing_kinds)]
    )


def test_late_arriving_load_splits_scd2_version(spark, tmp_path):
    days = [datetime(2016, 1, day) for day in (1, 2, 3)]
    rows = [
        (n, days[n], 7, customer_type)
        for n, customer_type in enumerate(["private", None, "private"])
    ]
    for batch in ([rows[0], rows[2]], [rows[1]]):
        loads = spark.createDataFrame(batch, SCHEMAS["customer_loads"])
        store = track_dimension(spark, CUSTOMERS, loads, tmp_path)
    expected = [
        (7, days[0], days[1], 1, "private", None),
        (7, days[1], days[2], 2, None, None),
        (7, days[2], None, 3, "private", days[2]),
    ]
    assert_rows_equal(store.read(CUSTOMERS.history), expected)


def test_purchase_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    loads = read_loads(spark, awkward_dir).purchases
    initial_store = facts.start_purchase_fact(
        spark, read_extract(spark, awkward_dir).purchases, tmp_path
    )
    with crash_at_commit():
        facts.apply_purchase_loads(spark, loads, tmp_path)
    assert_dataframes_equal(
        TableStore(spark, tmp_path).read("purchases"), initial_store.read("purchases")
    )
    for load_range in [(4, 7), (0, 5)]:
        store = facts.apply_purchase_loads(
            spark, loads.filter(load_time_filter(*load_range)), tmp_path
        )
    reference_sql = get_reference_sql(queries.purchases_incremental_merge)
    assert_matches_sql(store.read("purchases"), reference_sql, awkward_dir)
    paths_before_replay = set(tmp_path.rglob("*"))
    facts.apply_purchase_loads(spark, loads, tmp_path)
    assert set(tmp_path.rglob("*")) == paths_before_replay


def test_invoice_merge_log_is_unaffected_by_batching_and_replay(
    spark, awkward_dir, tmp_path
):
    loads = read_loads(spark, awkward_dir).invoices
    facts.start_invoice_fact(spark, read_extract(spark, awkward_dir).invoices, tmp_path)
    facts.apply_invoice_loads(spark, loads.filter(load_time_filter(0, 3)), tmp_path)
    store = facts.apply_invoice_loads(spark, loads, tmp_path)
    reference_sql = get_reference_sql(queries.invoices_incremental_merge)
    assert_matches_sql(facts.build_merge_report(store), reference_sql, awkward_dir)


def test_invoice_merge_log_reconciles_after_late_loads(spark, awkward_dir, tmp_path):
    loads = read_loads(spark, awkward_dir).invoices
    facts.start_invoice_fact(spark, read_extract(spark, awkward_dir).invoices, tmp_path)
    facts.apply_invoice_loads(spark, loads.filter(load_time_filter(4, 6)), tmp_path)
    store = facts.apply_invoice_loads(spark, loads, tmp_path)
    assert_matches_sql(
        store.read("invoices"), get_reference_sql(queries.merged_invoices), awkward_dir
    )
    latest_entry = max(facts.build_merge_report(store).collect())
    totals = store.read("invoices").agg(F.count("*"), F.sum("line_total"))
    assert_rows_equal(totals, [(latest_entry.target_rows, latest_entry.target_total)])


def test_correction_rewrites_only_affected_month_partitions(spark, tmp_path):
    january, february, march, april = (date(2016, month, 1) for month in (1, 2, 3, 4))

    def refresh_summary(load_day, invoice_months, invoice_amounts):
        load_at = datetime(2016, 5, load_day)
        purchases = [
            (invoice_id, month, 1, 7, 1, load_at)
            for invoice_id, month in invoice_months
        ]
        invoices = [
            (invoice_id, 7, 1, Decimal(amount), load_at)
            for invoice_id, amount in invoice_amounts
        ]
        store = product_revenue.refresh(
            spark,
            spark.createDataFrame(purchases, SCHEMAS["purchase_loads"]),
            spark.createDataFrame(invoices, SCHEMAS["invoice_item_loads"]),
            tmp_path,
        )
        return store.read(product_revenue.SUMMARY_TABLE).select("sale_month", "revenue")

    initial_df = refresh_summary(
        1, [(1, january), (2, february), (3, april)], [(1, 10), (2, 20)]
    )
    assert_rows_equal(initial_df, [(january, 10), (february, 20)])
    correction = 2, [(1, january), (2, march)], [(3, 30)]
    corrected_df = refresh_summary(*correction)
    assert_rows_equal(corrected_df, [(january, 10), (march, 20), (april, 30)])
    (unchanged_file,) = set(initial_df.inputFiles()) & set(corrected_df.inputFiles())
    assert str(january) in unchanged_file
    assert set(refresh_summary(*correction).inputFiles()) == set(
        corrected_df.inputFiles()
    )


def test_rebuild_overwrites_star_schema(spark, small_dir, awkward_dir, tmp_path):
    database = generate_temp_database_name()
    for data_dir in (small_dir, awkward_dir):
        star.build_star_schema(spark, read_extract(spark, data_dir), tmp_path, database)
    assert_matches_sql(
        star.read_denormalized_star(spark, database),
        get_reference_sql(queries.star_mart),
        awkward_dir,
    )


def test_withdrawn_loads_remain_only_in_raw_layer(spark, awkward_dir, tmp_path):
    loads = read_loads(spark, awkward_dir)
    database = generate_temp_database_name()
    day = date(2016, 2, 1)
    initial_store = build.apply_loads(spark, loads, tmp_path / "all", database)
    with crash_at_commit():
        build.withdraw_loads(spark, initial_store.root, database, [day])
    for days in ([day], [day], [date(1999, 1, 1)]):
        build.withdraw_loads(spark, initial_store.root, database, days)
    store = build.apply_loads(spark, loads, initial_store.root, database)
    assert store.version == initial_store.version + 1

    remaining_loads = RetailTables(
        *(table.filter(to_date("load_at") != day) for table in loads)
    )
    expected_store = build.apply_loads(
        spark, remaining_loads, tmp_path / "others", generate_temp_database_name()
    )
    for name in expected_store.tables:
        assert_dataframes_equal(
            store.read(name),
            (initial_store if name in LOAD_TABLES else expected_store).read(name),
        )


def test_violations_are_counted_as_of_each_load(spark, tmp_path):
    first, second, third = (datetime(2016, 1, day) for day in (1, 2, 3))
    day = date(2016, 1, 1)
    data_dir = write_tables(
        tmp_path,
        customer_loads=add_row_numbers(
            [(first, 1, "Private"), (second, 2, None), (third, 1, "private")]
        ),
        product_loads=add_row_numbers(
            [
                (first, 7, "Mug", None, Decimal("0.6999")),
                (third, 7, None, "Cups", Decimal("0.7")),
            ]
        ),
        # Customer 2 arrives late, product 8 never arrives, and invoice 11 moves to unknown customer 3.
        purchase_loads=[
            (10, day, 2, 7, 3, first),
            (11, day, 1, 8, 1, first),
            (11, day, 3, 8, 1, third),
        ],
        invoice_item_loads=[
            (10, 7, 3, Decimal("2.1"), first),
            (11, 8, 1, Decimal(1), second),
        ],
    )
    expected_counts = {
        ("customers", "customer_type", "not_null"): [0, 1, 1],
        ("customers", "customer_type", "accepted_values"): [1, 1, 0],
        ("products", "item", "not_null"): [0, 0, 1],
        ("products", "category", "not_null"): [1, 1, 0],
        ("products", "price", "not_null"): [0, 0, 0],
        ("customers", "customer_id", "unique"): [0, 0, 0],
        ("products", "product_id", "unique"): [0, 0, 0],
        ("fact", "line_key", "unique"): [0, 0, 0],
        ("purchases", "customer_id", "relationship"): [1, 0, 1],
        ("purchases", "product_id", "relationship"): [1, 1, 1],
        ("invoices", "product_id", "relationship"): [0, 1, 1],
        ("invoices", "price", "custom"): [1, 2, 1],
        ("fact", "match_status", "custom"): [1, 0, 0],
    }
    expected_rows = [
        (load_at, *test, count, count == 0)
        for test, counts in expected_counts.items()
        for load_at, count in zip((first, second, third), counts)
    ]
    assert_rows_equal(
        queries.warehouse_test_report(spark, data_dir, runs=3), expected_rows
    )


def test_incremental_load_does_not_scan_old_facts_or_rewrite_old_partitions(
    spark, tmp_path
):
    lines = [
        (n, date(2016, 1 + n // 100, 1), datetime(2016, 4, 1 + n // 290))
        for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        product_loads=add_row_numbers(
            [(datetime(2016, 4, 2), 7, "Mug", "Cups", Decimal(150))]
        ),
        purchase_loads=[(n, day, 1, 7, 1, load_at) for n, day, load_at in lines],
        invoice_item_loads=[(n, 7, 1, Decimal(n), load_at) for n, _, load_at in lines],
    )
    loads = read_loads(spark, data_dir)
    database = generate_temp_database_name()
    initial_loads = RetailTables(*(table.filter("day(load_at) = 1") for table in loads))
    before = build.apply_loads(spark, initial_loads, tmp_path / "warehouse", database)
    # Corrupt these files on purpose so that scanning the raw layer or the oldest fact rows fails.
    for name in ("purchases", "invoices", "purchase_loads", "invoice_item_loads"):
        for part_file in Path(before.root, before.tables[name].paths[0]).glob(
            "*.parquet"
        ):
            part_file.write_bytes(b"unreadable")

    after = build.apply_loads(spark, loads, before.root, database)
    (rewritten_path,) = set(after.tables[star.FACT_TABLE].paths) - set(
        before.tables[star.FACT_TABLE].paths
    )
    assert rewritten_path.endswith("2016-03-01")
    assert_matches_sql(
        after.read("test_report"),
        get_reference_sql(queries.warehouse_test_report),
        data_dir,
    )


def test_redelivery_runs_change_detection_once_and_rewrites_no_partitions(
    spark, tmp_path
):
    # Synthetic edge cases: null keys, null amounts and a duplicate record.
    extra_records = {
        "purchases.csv": ",2015-01-10,1,12,1\n109,,1,12,1\n"
        + "110,2015-01-10,9,12,\n" * 2,
        "invoice_items.csv": "109,,1,1.00\n109,12,,\n",
    }
    delivery_args = (
        shop.deliver(tmp_path / "in", extra_records),
        tmp_path / "warehouse",
        generate_temp_database_name(),
    )
    initial_store = build.load_delivery(spark, *delivery_args, datetime(2016, 1, 1))
    with recorded_plans() as plans:
        rerun_store = build.load_delivery(spark, *delivery_args, datetime(2016, 1, 2))
    (comparison_plan,) = (
        plan for plan in plans if "windowspecdefinition(invoice_id" in plan
    )
    # Four scans per fact table: new versions, stored lines, and the lookup keys from both facts.
    assert comparison_plan.count("FileScan") == 8
    assert (
        rerun_store.tables[star.FACT_TABLE].paths
        == initial_store.tables[star.FACT_TABLE].paths
    )
    assert_dataframes_equal(
        rerun_store.read("test_tallies"), initial_store.read("test_tallies")
    )
    for name in ("purchases", "invoices"):
        assert_rows_equal(
            rerun_store.read(name).select("load_at").distinct(),
            [(datetime(2016, 1, 2),)],
        )


def test_incremental_matches_full_build_for_resent_reverted_and_incomplete_lines(
    spark, tmp_path
):
    load_times = [datetime(2016, 1, n) for n in (1, 2, 3, 4)]
    day = date(2016, 1, 1)
    data_dir = write_tables(
        tmp_path / "data",
        customer_loads=add_row_numbers(
            [(load_times[0], 1, "private"), (load_times[1], None, None)]
        ),
        product_loads=add_row_numbers([(load_times[0], 7, "Mug", "Cups", Decimal(2))]),
        # Invoice 10 is updated and then reverted; 13, 14 and 15 change only date, quantity or amount.
        purchase_loads=[
            *(
                (10, day, customer_id, 7, 1, load_at)
                for customer_id, load_at in zip((1, 1, 7, 1), load_times)
            ),
            *[(11, day, 1, 1, None, load_times[3])] * 2,
            (12, day, None, 7, 1, load_times[0]),
            (None, day, 1, 7, 1, load_times[2]),
            *((invoice_id, day, 1, 7, 1, load_times[0]) for invoice_id in (13, 14)),
            (13, date(2015, 12, 1), 1, 7, 1, load_times[2]),
            (14, day, 1, 7, 5, load_times[2]),
        ],
        invoice_item_loads=[
            *(
                (10, 7, units, Decimal(4), load_at)
                for units, load_at in zip((2, 2, 1, 2), load_times)
            ),
            (11, 1, None, None, load_times[1]),
            (12, 7, 0, Decimal(1), load_times[0]),
            *[(12, 7, 1, Decimal(1), load_times[2])] * 2,
            (12, None, 1, Decimal(1), load_times[3]),
            (15, 7, 1, Decimal(1), load_times[1]),
            (15, 7, 1, Decimal(3), load_times[2]),
        ],
    )
    loads = read_loads(spark, data_dir)
    full_store = build.apply_loads(
        spark, loads, tmp_path / "whole", generate_temp_database_name()
    )
    for batch in (
        RetailTables(*(table.filter("day(load_at) < 3") for table in loads)),
        loads,
    ):
        incremental_store = build.apply_loads(
            spark, batch, tmp_path / "stepwise", generate_temp_database_name()
        )
    assert_matches_sql(
        full_store.read("test_report"),
        get_reference_sql(queries.warehouse_test_report),
        data_dir,
    )
    for name in full_store.tables:
        assert_dataframes_equal(incremental_store.read(name), full_store.read(name))


def test_withdrawal_recomputes_report_only_from_earliest_withdrawn_load(
    spark, tmp_path, monkeypatch
):
    load_times = [datetime(2016, 1, n) for n in (1, 2, 3, 4)]
    day = date(2016, 1, 1)
    customer_rows = list(
        zip(load_times, (1, None, 2, 1), ("private", None, "private", None))
    )
    prices = list(zip(load_times, (Decimal(1), Decimal(5), None, Decimal(3))))

    def write_loads(name, retained_times):
        # Each load updates one line and includes a duplicate row and rows with a partially null key.
        loads = [
            (n, load_at)
            for n, load_at in enumerate(load_times)
            if load_at in retained_times
        ]
        return write_tables(
            tmp_path / name,
            customer_loads=add_row_numbers(
                [row for row in customer_rows if row[0] in retained_times]
            ),
            product_loads=add_row_numbers(
                [
                    (t, 7, "Mug", None, price)
                    for t, price in prices
                    if t in retained_times
                ]
            ),
            purchase_loads=[
                (key, day, n, 7, 1, t) for n, t in loads for key in (9, n, n, None)
            ],
            invoice_item_loads=[
                (9, key, 1, Decimal(n), t) for n, t in loads for key in (7, n, n, None)
            ],
        )

    loads = read_loads(spark, write_loads("all", load_times))
    database = generate_temp_database_name()
    root = build.apply_loads(spark, loads, tmp_path / "warehouse", database).root
    original_net = load_tests._net
    scan_counts = []
    tally_load_times = []

    def net_spy(events, *keys):
        if keys == ("load_at", "test"):
            scan_counts.append(get_query_plan(events).count("rows:bigint"))
        elif "load_at" not in keys:
            tally_load_times.append(
                {load_at for (load_at,) in events.select("load_at").collect()}
            )
        return original_net(events, *keys)

    monkeypatch.setattr(load_tests, "_net", net_spy)
    # Withdraw the last load, then the first, then all remaining loads.
    for step, retained_times in enumerate([load_times[:3], load_times[1:3], []]):
        store = build.withdraw_loads(
            spark, root, database, set(load_times) - set(retained_times)
        )
        expected = get_reference_sql(queries.warehouse_test_report), write_loads(
            f"step{step}", retained_times
        )
        assert_matches_sql(store.read("test_report"), *expected)
    assert tally_load_times == [{None}, set(load_times[1:3]), set()]
    # The test_tallies table is scanned once per dimension.
    assert scan_counts == [2, 2, 2]
