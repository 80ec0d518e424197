"""Tests that the daily ETL job publishes atomically, regardless of where it is interrupted."""

import os
import re
from datetime import date

import pytest

from tests import shop
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.faults import crash_at_commit, crash_at_export
from tillbook.plans.daily_etl import DailyRun, live_run, run_daily_etl
from tillbook.plans.stages import STAGE_NAMES, build_stage_report
from tillbook.retail import TABLE_NAMES
from tillbook.sources.csv_export import CsvExport
from tillbook.sources.store import TableStore

MONDAY = date(2016, 1, 4)
TUESDAY = date(2016, 1, 5)


class EtlEnvironment:
    """An ETL test environment with its own raw, staging and output directories."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.output = CsvExport(spark, root / "output")

    def deliver(self, day, **overrides):
        shop.deliver(self.root / "raw" / str(day), **overrides)
        return self

    def run(self, day, **options):
        directories = (str(self.root / name) for name in ("raw", "stages", "output"))
        return run_daily_etl(self.spark, day, *directories, **options)

    def store(self, name):
        return TableStore(self.spark, self.root / name)

    def published_files(self):
        part_files = (
            path for name in TABLE_NAMES for path in self.root.glob(f"output/{name}/*")
        )
        return {path: path.read_bytes() for path in part_files}

    def assert_publishes_the_same_as(self, other):
        for name in TABLE_NAMES:
            assert_dataframes_equal(self.output.read(name), other.output.read(name))


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    env = EtlEnvironment(spark, tmp_path_factory.mktemp("site")).deliver(MONDAY)
    assert env.run(MONDAY) == DailyRun(MONDAY, "published", 5, 4, 9, 10, 0, MONDAY)
    return env


@pytest.fixture
def site(spark, tmp_path):
    return EtlEnvironment(spark, tmp_path).deliver(MONDAY)


def test_every_stage_produces_a_report(undisturbed):
    stage_store = undisturbed.store("stages")
    null_counts = [
        ("customers", "customer_type", 1),
        ("products", "price", 1),
        ("invoices", "price", 1),
    ]
    assert_rows_equal(build_stage_report(stage_store, "nulls"), null_counts)
    row_counts = [(6, 5, 1), (5, 4, 1), (10, 9, 1), (10, 10, 0)]
    assert_rows_equal(
        build_stage_report(stage_store, "duplicates"),
        [(t, *n) for t, n in zip(TABLE_NAMES, row_counts)],
    )
    rollup_df = build_stage_report(stage_store, "main").filter("removed_rows >= 0")
    assert_rows_equal(rollup_df.select("rows_after"), [n[:1] for n in row_counts])
    lowest_df = build_stage_report(stage_store, "anomaly").filter("side = 'lowest'")
    assert_rows_equal(
        lowest_df.select("place", "invoice_id"), [(1, 104), (2, 102), (3, 106)]
    )


def test_run_resumes_after_each_stop_and_crash(site, undisturbed):
    committed_tables = {}
    for stage in STAGE_NAMES:
        if stage == "duplicates":
            with crash_at_commit():
                site.run(MONDAY)
            assert site.store("stages").tables == committed_tables
        assert site.run(MONDAY, stop_after=stage) == DailyRun(MONDAY, "stopped")
        assert site.store("stages").tables.items() >= committed_tables.items()
        committed_tables = site.store("stages").tables

    with crash_at_export("invoices"):
        site.run(MONDAY)
    assert site.published_files() == {}

    assert site.run(MONDAY).status == "published"
    assert site.store("stages").tables == committed_tables
    site.assert_publishes_the_same_as(undisturbed)

    assert site.run(MONDAY).status == "published"
    assert all(
        table != committed_tables[name]
        for name, table in site.store("stages").tables.items()
    )
    site.assert_publishes_the_same_as(undisturbed)


def test_restart_recomputes_stages_when_input_files_change(site):
    site.run(MONDAY, stop_after="duplicates")
    site.deliver(MONDAY, added={"customers.csv": "6,private\n"})
    assert site.run(MONDAY).customers == 6


def test_failed_run_preserves_published_output(spark, site):
    site.run(MONDAY)
    published_files = site.published_files()

    run = site.deliver(TUESDAY, without=["products.csv"]).run(TUESDAY)
    assert (run.status, run.customers, run.live_run) == ("failed_extract", None, MONDAY)
    assert "products.csv" in run.problem

    # Inject a synthetic corrupt record.
    run = site.deliver(TUESDAY, added={"purchases.csv": ",soon,1,10,1\n"}).run(TUESDAY)
    assert (run.status, run.live_run) == ("failed_extract", MONDAY)

    run = site.deliver(TUESDAY, added={"purchases.csv": "109,2015-01-01,9,10,1\n"}).run(
        TUESDAY
    )
    assert (run.status, run.orphans, run.live_run) == ("failed_references", 1, MONDAY)
    assert site.published_files() == published_files

    assert site.run(TUESDAY, on_orphans="warn").status == "published"
    assert live_run(spark, site.output.root) == TUESDAY


def test_run_supports_custom_date_format_and_cleans_up_checkpoints(
    spark, site, undisturbed
):
    site.deliver(
        MONDAY, added={"products.csv": '13,"two\nlines",,\n13,Spoon,Kitchen,\n'}
    )
    path = site.root / "raw" / str(MONDAY) / "purchases.csv"
    path.write_text(re.sub(r"(\d+)-(\d+)-(\d+)", r"\3.\2.\1 23:59", path.read_text()))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = set(os.listdir(checkpoint_dir))
    assert site.run(MONDAY, date_format="dd.MM.yyyy HH:mm").status == "published"
    assert set(os.listdir(checkpoint_dir)) == files_before
    site.assert_publishes_the_same_as(undisturbed)
