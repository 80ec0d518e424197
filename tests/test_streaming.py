"""Test that streaming job output is unaffected by arrival order, redelivery and crashes."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    get_reference_sql,
)
from tests.datasets import load_time_filter
from tests.faults import crash_at_commit
from tillbook.cleaning.queries import priced_products
from tillbook.operators.rows import union_by_name
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_table
from tillbook.streaming import customers, invoices, purchases, queries
from tillbook.streaming.inbox import Inbox


class StreamInbox:
    """Test helper that delivers filtered rows from an edge-case table to a streaming inbox."""

    def __init__(self, spark, data_dir, root, source, file_format="parquet"):
        self.rows = read_table(spark, data_dir, source)
        self.inbox = Inbox(spark, str(root / "in box" / source), source, file_format)

    def send(self, condition):
        self.inbox.deliver(self.rows.filter(condition).repartition(2))


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return partial(StreamInbox, spark, awkward_dir, tmp_path)


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


def run_with_two_crashes(run_job):
    """Crash before the table commit, then between it and Spark's checkpoint commit, then rerun."""
    for after_commit in (False, True):
        with crash_at_commit(afterwards=after_commit):
            run_job()
    return run_job()


def hash_bucket_filter(bucket):
    return pmod(xxhash64("load_at", "customer_id"), lit(3)) == bucket


def test_ingest_handles_out_of_order_and_duplicate_loads(
    spark, feed, job_dir, awkward_dir
):
    source = feed("purchase_loads", "csv")
    run_job = partial(purchases.ingest_purchases, source.inbox, job_dir)
    for load_range in [(4, 7), (5, 7)]:
        source.send(load_time_filter(*load_range))
    run_job()
    source.send(load_time_filter(0, 5))
    assert_matches_sql(
        run_with_two_crashes(run_job),
        get_reference_sql(queries.incremental_file_ingest),
        awkward_dir,
    )
    version = TableStore(spark, job_dir).version
    run_job()
    assert TableStore(spark, job_dir).version == version


def test_job_starts_with_empty_inbox(feed, job_dir, awkward_dir):
    source = feed("purchase_loads")
    run_job = partial(purchases.update_daily_units, source.inbox, job_dir)
    assert_rows_equal(run_job(), [])
    source.send(load_time_filter(0, 7))
    assert_matches_sql(
        run_job(), get_reference_sql(queries.stream_daily_units), awkward_dir
    )


def test_job_cannot_resume_without_checkpoint(spark, feed, job_dir):
    TableStore(spark, job_dir).commit(batch_id=0)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        purchases.ingest_purchases(feed("purchase_loads").inbox, job_dir)


def test_daily_units_count_each_line_exactly_once(feed, job_dir, awkward_dir):
    source = feed("purchase_loads")
    run_job = partial(purchases.update_daily_units, source.inbox, job_dir)
    source.send(load_time_filter(0, 2))
    run_job()
    for load_range in [(1, 5), (4, 7)]:
        source.send(load_time_filter(*load_range))
    assert_matches_sql(
        run_with_two_crashes(run_job),
        get_reference_sql(queries.stream_daily_units),
        awkward_dir,
    )


def test_alerts_are_raised_once_per_load(spark, feed, job_dir, awkward_dir):
    source = feed("invoice_item_loads")
    products = priced_products(spark, awkward_dir)
    run_job = partial(invoices.raise_price_alerts, source.inbox, products, job_dir)
    source.send(load_time_filter(4, 7))
    run_job()
    for load_range in [(0, 5), (0, 2)]:
        source.send(load_time_filter(*load_range))
    assert_matches_sql(
        run_with_two_crashes(run_job),
        get_reference_sql(queries.stream_price_alerts),
        awkward_dir,
    )


def test_facts_match_regardless_of_stream_arrival_order(feed, job_dir, awkward_dir):
    purchase_source = feed("purchase_loads")
    invoice_source = feed("invoice_item_loads")
    run_job = partial(
        invoices.match_facts, purchase_source.inbox, invoice_source.inbox, job_dir
    )
    for source, load_range in [(invoice_source, (0, 3)), (purchase_source, (0, 7))]:
        source.send(load_time_filter(*load_range))
        run_job()
    invoice_source.send(load_time_filter(3, 7))
    assert_matches_sql(
        run_with_two_crashes(run_job),
        get_reference_sql(queries.stream_fact_match),
        awkward_dir,
    )


def test_customer_directory_handles_out_of_order_and_duplicate_rows(
    feed, job_dir, awkward_dir
):
    source = feed("customer_loads")
    run_job = partial(customers.update_directory, source.inbox, job_dir)
    source.send(col("row_no") % 2 == 0)
    run_with_two_crashes(run_job)
    source.send((col("row_no") % 2 == 1) | hash_bucket_filter(0))
    assert_matches_sql(
        run_job(), get_reference_sql(queries.stream_current_customers), awkward_dir
    )


def test_late_arriving_rows_backdate_first_purchase(spark, feed, job_dir):
    source = feed("purchase_loads")
    existing_customers = spark.createDataFrame(
        [(1,), (1,), (None,)], "customer_id bigint"
    )
    run_job = partial(
        customers.count_new_customers, source.inbox, existing_customers, job_dir
    )
    first_batch_filter = coalesce(
        col("invoice_date") > "2016-01-01", lit(True)
    ) | hash_bucket_filter(1)
    source.send(first_batch_filter)
    run_job()
    source.send(~first_batch_filter)
    new_customer_purchases = source.rows.filter(
        "customer_id <> 1 AND invoice_date IS NOT NULL"
    )
    first_purchase_dates = new_customer_purchases.groupBy("customer_id").agg(
        F.min("invoice_date").alias("day")
    )
    expected = first_purchase_dates.groupBy("day").count().collect()
    assert_rows_equal(run_with_two_crashes(run_job).drop("new_customers_cum"), expected)


@pytest.mark.parametrize("leader", ["purchases", "customers"])
def test_each_purchase_is_passed_or_held_exactly_once(
    feed, job_dir, awkward_dir, leader
):
    purchase_source = feed("purchase_loads")
    customer_source = feed("customer_loads")
    run_job = partial(
        customers.hold_orphans, purchase_source.inbox, customer_source.inbox, job_dir
    )
    leading, lagging = (
        (purchase_source, customer_source)
        if leader == "purchases"
        else (customer_source, purchase_source)
    )
    leading.send(load_time_filter(0, 7))
    lagging.send(load_time_filter(0, 1))
    run_job()
    lagging.send(load_time_filter(1, 7))
    store = run_with_two_crashes(run_job)
    report = customers.build_held_orphans_report(store)
    assert_matches_sql(
        report, get_reference_sql(queries.stream_orphan_hold), awkward_dir
    )
    all_purchases = union_by_name(
        [store.read("passed").drop("known_at"), store.read("held")]
    )
    assert_dataframes_equal(
        all_purchases, purchase_source.rows.filter("customer_id IS NOT NULL")
    )
