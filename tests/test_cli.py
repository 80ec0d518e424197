"""End-to-end tests for the CLI commands in the daily workflow."""

from datetime import date, datetime

import pytest

from tests import shop
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tillbook.cli import main
from tillbook.plain_sql import build_statement
from tillbook.sources.catalog import generate_temp_database_name
from tillbook.sources.csv_export import CsvExport
from tillbook.sources.store import TableStore


def run(*args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*args, *flags])


def test_sql_job_reads_daily_etl_output(spark, tmp_path):
    etl_dirs = {
        name: tmp_path / name for name in ("raw_dir", "stage_dir", "output_dir")
    }
    assert run("daily-etl", run_date="2016-01-04", **etl_dirs) == 1
    shop.deliver(tmp_path / "raw_dir" / "2016-01-04")
    assert run("daily-etl", run_date="2016-01-04", **etl_dirs) == 0

    target_dirs = {name: tmp_path / name for name in ("table_dir", "report_dir")}
    options = {
        "database": generate_temp_database_name(),
        "cohort": "2015-02-14",
        "threshold": 0,
        "share": 0.1,
    }
    assert (
        run("typed-tables", clean_dir=etl_dirs["output_dir"], **target_dirs, **options)
        == 0
    )
    reports_df = (
        CsvExport(spark, target_dirs["report_dir"])
        .read("reports")
        .select("report", "subject")
    )
    assert_rows_equal(
        reports_df,
        [("retention", "2015-02"), ("under_spend", "4"), ("under_spend", "5")],
    )


@pytest.mark.parametrize(
    "day, options",
    [("2016-01-03", {}), ("1/3/2016 9:15", {"date_format": "M/d/yyyy H:mm"})],
)
def test_stream_ingests_csv_file(spark, tmp_path, day, options):
    (tmp_path / "purchase_loads").mkdir()
    (tmp_path / "purchase_loads" / "monday.csv").write_text(
        "invoice_id,invoice_date,customer_id,product_id,quantity,load_at\n"
        + f"1,{day},5,7,2,2016-01-04T02:00:00\n" * 2
    )
    assert (
        run("stream", "ingest", inbox_dir=tmp_path, job_dir=tmp_path / "job", **options)
        == 0
    )
    purchases_df = TableStore(spark, tmp_path / "job").read("purchases")
    assert_rows_equal(
        purchases_df.select("invoice_date", "quantity"), [(date(2016, 1, 3), 4)]
    )


def test_merge_bootstraps_from_extract_only_once(spark, small_dir, tmp_path):
    for _ in range(2):
        assert run("merge", "invoices", data_dir=small_dir, table_dir=tmp_path) == 0
    merged_df = TableStore(spark, tmp_path).read("invoices")
    assert_matches_sql(
        merged_df, build_statement("warehouse", "merged_invoices"), small_dir
    )


def test_lists_queries_and_stores_results(spark, small_dir, tmp_path, capsys):
    run("list")
    assert "quality.dq_row_counts: The number of rows" in capsys.readouterr().out
    for _ in range(2):
        run("query", "quality.dq_row_counts", data_dir=small_dir, output_dir=tmp_path)
    assert TableStore(spark, tmp_path).read("dq_row_counts").count() == 4
    run("unused", store_dir=tmp_path)
    assert capsys.readouterr().out.startswith(f"{tmp_path}/dq_row_counts/v1-")


def test_delivery_load_is_timestamped_idempotent_and_reversible(spark, tmp_path):
    target = {
        "warehouse_dir": tmp_path / "warehouse",
        "database": generate_temp_database_name(),
    }
    incomplete_dir = shop.deliver(tmp_path / "incomplete", without=["products.csv"])
    assert run("load-delivery", csv_dir=incomplete_dir, **target) == 1
    assert not target["warehouse_dir"].exists()

    started_at = datetime.now()
    csv_dir = shop.deliver(tmp_path / "whole")
    assert run("load-delivery", csv_dir=csv_dir, **target) == 0
    ((load_at,),) = collect_rows(
        spark.table("raw_purchase_loads").select("load_at").distinct()
    )
    assert started_at <= load_at <= datetime.now()
    assert (
        run("load-delivery", csv_dir=csv_dir, load_at=load_at.isoformat(), **target)
        == 0
    )
    fact_table = f"{target['database']}.fact_lines"
    assert (
        spark.table("raw_purchase_loads").count(),
        spark.table(fact_table).count(),
    ) == (12, 10)

    assert run("withdraw", str(load_at.date()), **target) == 0
    assert (
        spark.table("raw_purchase_loads").count(),
        spark.table(fact_table).count(),
    ) == (12, 0)
