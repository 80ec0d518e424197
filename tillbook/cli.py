"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.queries import priced_products
from tillbook.deliveries.extract import ExtractError
from tillbook.discovery import find_queries
from tillbook.functions.csv_fields import ISO_DATE
from tillbook.plans.analyst_batch import run_analyst_batch
from tillbook.plans.daily_etl import run_daily_etl
from tillbook.plans.handover import export_delivery, load_export
from tillbook.plans.stages import STAGE_NAMES
from tillbook.plans.typed_tables import build_standard_reports
from tillbook.retail import TABLE_NAMES
from tillbook.session import build_session
from tillbook.sources.csv_export import export_csv
from tillbook.sources.store import TableStore
from tillbook.sources.tables import (
    EXTRACT_TABLES,
    FACT_LOAD_TABLES,
    LOAD_TABLES,
    read_extract,
    read_loads,
    read_table,
)
from tillbook.streaming import customers, invoices, purchases
from tillbook.streaming.inbox import Inbox
from tillbook.warehouse import facts, product_revenue
from tillbook.warehouse.build import apply_loads, load_delivery, withdraw_loads
from tillbook.warehouse.star import build_star_schema

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

FACT_MERGES = {
    facts.PURCHASES: (facts.start_purchase_fact, facts.apply_purchase_loads),
    facts.INVOICES: (facts.start_invoice_fact, facts.apply_invoice_loads),
}

# Job name -> (job function, streaming sources, optional static table reader).
STREAM_JOBS = {
    "ingest": (purchases.ingest_purchases, ["purchase_loads"], None),
    "daily-units": (purchases.update_daily_units, ["purchase_loads"], None),
    "price-alerts": (
        invoices.raise_price_alerts,
        ["invoice_item_loads"],
        priced_products,
    ),
    "fact-match": (invoices.match_facts, FACT_LOAD_TABLES, None),
    "directory": (customers.update_directory, ["customer_loads"], None),
    "orphan-hold": (customers.hold_orphans, ["purchase_loads", "customer_loads"], None),
    "new-customers": (
        customers.count_new_customers,
        ["purchase_loads"],
        lambda spark, data_dir: read_table(spark, data_dir, "raw_purchases"),
    ),
}


def _daily_etl(spark: SparkSession, args: Arguments) -> int:
    """Load, clean, validate and publish one day's four CSV files."""
    dirs = args.raw_dir, args.stage_dir, args.output_dir
    options = {
        name: vars(args)[name] for name in ("on_orphans", "stop_after", "date_format")
    }
    result = run_daily_etl(spark, args.run_date, *dirs, **options)
    return 1 if result.problem else 0


def _analyst_batch(spark: SparkSession, args: Arguments) -> int:
    """Clean with warnings only, export the four tables and run the standard analyses."""
    sources = args.csv_dir or read_extract(spark, args.data_dir)
    result = run_analyst_batch(
        spark, sources, args.export_dir, date_format=args.date_format
    )
    return 1 if result.failures else 0


def _export(spark: SparkSession, args: Arguments) -> None:
    """Clean one day's four CSV files and overwrite the export; orphan rows only log a warning."""
    export_delivery(
        spark, args.run_date, args.raw_dir, args.export_dir, args.date_format
    )


def _typed_tables(spark: SparkSession, args: Arguments) -> None:
    """Load published clean tables into constrained SQL tables and export their reports."""
    load_export(spark, args.clean_dir, args.table_dir, args.database)
    options = {
        name: vars(args)[name]
        for name in ("cohort", "threshold", "share")
        if name in args
    }
    export_csv(
        spark,
        {"reports": build_standard_reports(spark, args.database, **options)},
        args.report_dir,
    )


def _warehouse(spark: SparkSession, args: Arguments) -> None:
    """Process new loads incrementally through all warehouse layers."""
    apply_loads(
        spark, read_loads(spark, args.data_dir), args.warehouse_dir, args.database
    )


def _load_delivery(spark: SparkSession, args: Arguments) -> None:
    """Ingest a delivery's four CSV files into the warehouse with a load timestamp."""
    target = args.warehouse_dir, args.database
    load_delivery(spark, args.csv_dir, *target, args.load_at, args.date_format)


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Roll back the warehouse loads for the given dates, keeping all others."""
    withdraw_loads(spark, args.warehouse_dir, args.database, args.days)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge loads into a stored fact table, initializing it from the extract if it is missing."""
    init_fact, merge_loads = FACT_MERGES[args.fact]
    if args.fact not in TableStore(spark, args.table_dir):
        init_fact(
            spark, _read_source_table(spark, args, EXTRACT_TABLES), args.table_dir
        )
    merge_loads(spark, _read_source_table(spark, args, LOAD_TABLES), args.table_dir)


def _read_source_table(
    spark: SparkSession, args: Arguments, names: Sequence[str]
) -> DataFrame:
    return read_table(spark, args.data_dir, names[TABLE_NAMES.index(args.fact)])


def _product_revenue(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored monthly product revenue from the purchase and invoice loads."""
    loads = (read_table(spark, args.data_dir, name) for name in FACT_LOAD_TABLES)
    product_revenue.refresh(spark, *loads, args.table_dir)


def _star(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the star schema from a full extract."""
    build_star_schema(
        spark, read_extract(spark, args.data_dir), args.mart_dir, args.database
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files added to <inbox-dir>/<source> since the last run."""
    job, sources, read_static = STREAM_JOBS[args.job]
    formats = args.format, args.date_format
    inputs = [
        Inbox(spark, f"{args.inbox_dir}/{name}", name, *formats) for name in sources
    ]
    if read_static:
        if not args.data_dir:
            raise SystemExit(f"{args.job} needs --data-dir")
        inputs.append(read_static(spark, args.data_dir))
    job(*inputs, args.job_dir)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and store its result, or show its first rows."""
    result = find_queries()[args.name](spark, args.data_dir)
    if args.output_dir:
        store = TableStore(spark, args.output_dir)
        store.replace(args.name.partition(".")[2], result, file_format=args.format)
        store.commit()
    else:
        result.show(truncate=40)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the superseded and abandoned paths in an output directory that can be cleaned up."""
    for path in TableStore(spark, args.store_dir).unused_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(option, required=True)
        return subparser

    def add_date_format_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--date-format", default=ISO_DATE, help="a Spark datetime pattern"
        )

    subparser = add_command(
        "daily-etl", _daily_etl, "--raw-dir", "--stage-dir", "--output-dir"
    )
    subparser.add_argument("--run-date", required=True, type=date.fromisoformat)
    subparser.add_argument("--on-orphans", choices=["fail", "warn"], default="fail")
    subparser.add_argument("--stop-after", choices=STAGE_NAMES)
    add_date_format_option(subparser)

    subparser = add_command("export", _export, "--raw-dir", "--export-dir")
    subparser.add_argument("--run-date", required=True, type=date.fromisoformat)
    add_date_format_option(subparser)

    subparser = add_command("analyst-batch", _analyst_batch, "--export-dir")
    add_date_format_option(subparser)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv-dir", help="a folder with the four CSV files")
    source_group.add_argument(
        "--data-dir", help="a folder with the four raw Parquet tables"
    )

    dir_options = "--clean-dir", "--table-dir", "--report-dir"
    subparser = add_command("typed-tables", _typed_tables, *dir_options, "--database")
    unset = argparse.SUPPRESS
    subparser.add_argument(
        "--cohort", type=date.fromisoformat, default=unset, help="a day in it"
    )
    subparser.add_argument("--threshold", type=Decimal, default=unset)
    subparser.add_argument("--share", type=Decimal, default=unset)

    subparser = add_command(
        "load-delivery", _load_delivery, "--csv-dir", "--warehouse-dir", "--database"
    )
    subparser.add_argument(
        "--load-at", type=datetime.fromisoformat, help="by default now"
    )
    add_date_format_option(subparser)

    subparser = add_command("withdraw", _withdraw, "--warehouse-dir", "--database")
    subparser.add_argument("days", nargs="+", type=date.fromisoformat)

    add_command("warehouse", _warehouse, "--data-dir", "--warehouse-dir", "--database")
    add_command("star", _star, "--data-dir", "--mart-dir", "--database")
    add_command("product-revenue", _product_revenue, "--data-dir", "--table-dir")
    add_command("merge", _merge, "--data-dir", "--table-dir").add_argument(
        "fact", choices=FACT_MERGES
    )

    subparser = add_command("stream", _stream, "--inbox-dir", "--job-dir")
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument(
        "--data-dir", help="the extract, for jobs that compare against it"
    )
    subparser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    add_date_format_option(subparser)

    subparser = add_command("query", _query, "--data-dir")
    subparser.add_argument(
        "name", choices=find_queries(), metavar="name", help="see `list`"
    )
    subparser.add_argument("--output-dir")
    subparser.add_argument("--format", choices=["csv", "parquet"], default="parquet")

    add_command("unused", _unused, "--store-dir")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the job failed validation."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in find_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tillbook {args.command}")
    try:
        return args.run(spark, args) or 0
    except ExtractError as error:
        log.error("%s", error)
        return 1
