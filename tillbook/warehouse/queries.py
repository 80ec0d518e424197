"""Run the warehouse jobs on the loads in a data directory, writing to scratch directories.

Incremental jobs process the loads in `runs` batches, oldest first. The result does not depend on
the number of batches.
"""

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.sales import match_sales
from tillbook.deliveries.archive import list_run_dates, restore_files
from tillbook.deliveries.extract import ExtractError
from tillbook.retail import LINE_KEY, RetailTables
from tillbook.session import create_literal_df
from tillbook.sources.catalog import generate_temp_database_name
from tillbook.sources.replay import iter_load_batches
from tillbook.sources.scratch import create_scratch_dir
from tillbook.sources.store import TableStore
from tillbook.sources.tables import (
    FACT_LOAD_TABLES,
    LOAD_TABLES,
    SCHEMAS,
    read_extract,
    read_loads,
    read_table,
)
from tillbook.warehouse import (
    build,
    facts,
    point_in_time,
    product_revenue,
    raw_layer,
    star,
)
from tillbook.warehouse.history import (
    CUSTOMERS,
    PRODUCTS,
    Dimension,
    get_latest_per_load,
    track_dimension,
    build_scd2_versions,
)
from tillbook.warehouse.load_tests import REPORT_TABLE

log = logging.getLogger(__name__)


def _read_fact_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in FACT_LOAD_TABLES]


def raw_append_load_at(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Append the loads of all four sources to a raw layer and return stored row counts per load."""
    raw_dir = create_scratch_dir(spark, "raw-layer")
    for loads in iter_load_batches(read_loads(spark, data_dir), runs):
        store = raw_layer.append_to_raw_layer(spark, RetailTables(*loads), raw_dir)
    return raw_layer.get_load_row_counts(store)


def _build_dimension_store(
    spark: SparkSession, data_dir: str, dimension: Dimension, runs: int
) -> TableStore:
    table_dir = create_scratch_dir(spark, dimension.history)
    for (loads,) in iter_load_batches(
        [read_table(spark, data_dir, dimension.loads)], runs
    ):
        store = track_dimension(spark, dimension, loads, table_dir)
    return store


def _build_dimension_history(
    spark: SparkSession, data_dir: str, dimension: Dimension, runs: int
) -> DataFrame:
    return (
        _build_dimension_store(spark, data_dir, dimension, runs)
        .read(dimension.history)
        .drop("last_seen_at")
    )


def customer_snapshot_history(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Return the SCD2 history of each customer's type."""
    return _build_dimension_history(spark, data_dir, CUSTOMERS, runs)


def product_snapshot_history(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Return the SCD2 history of each product's name, category and list price."""
    return _build_dimension_history(spark, data_dir, PRODUCTS, runs)


def list_price_history(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Return the validity period of each list price, ignoring name and category changes."""
    return _build_dimension_history(
        spark, data_dir, PRODUCTS._replace(attributes=("price",)), runs
    )


def customer_dim_current(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Return the current customer dimension, derived from its history."""
    return _build_dimension_store(spark, data_dir, CUSTOMERS, runs).read(
        CUSTOMERS.current
    )


def product_dim_current(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Return the current product dimension, derived from its history."""
    return _build_dimension_store(spark, data_dir, PRODUCTS, runs).read(
        PRODUCTS.current
    )


def purchases_incremental_merge(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Initialize the purchase fact table from the extract, merge all loads and return it."""
    table_dir = create_scratch_dir(spark, "purchase-fact")
    facts.start_purchase_fact(
        spark, read_table(spark, data_dir, "raw_purchases"), table_dir
    )
    for (loads,) in iter_load_batches(
        [read_table(spark, data_dir, "purchase_loads")], runs
    ):
        store = facts.apply_purchase_loads(spark, loads, table_dir)
    return store.read(facts.PURCHASES)


def _build_invoice_fact(spark: SparkSession, data_dir: str, runs: int) -> TableStore:
    table_dir = create_scratch_dir(spark, "invoice-fact")
    facts.start_invoice_fact(
        spark, read_table(spark, data_dir, "raw_invoice_items"), table_dir
    )
    for (loads,) in iter_load_batches(
        [read_table(spark, data_dir, "invoice_item_loads")], runs
    ):
        store = facts.apply_invoice_loads(spark, loads, table_dir)
    return store


def merged_invoices(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Initialize the invoice fact table from the extract, merge all loads and return it."""
    return _build_invoice_fact(spark, data_dir, runs).read(facts.INVOICES)


def invoices_incremental_merge(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> DataFrame:
    """Merge invoice loads into the fact table; report inserted, updated and unchanged rows per load."""
    return facts.build_merge_report(_build_invoice_fact(spark, data_dir, runs))


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Incrementally refresh monthly product revenue with late-arriving rows and corrections."""
    table_dir = create_scratch_dir(spark, "product-revenue")
    for purchases, invoices in iter_load_batches(
        _read_fact_loads(spark, data_dir), runs
    ):
        store = product_revenue.refresh(spark, purchases, invoices, table_dir)
    return store.read(product_revenue.SUMMARY_TABLE)


def price_flag_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each paid price against the list price in effect on the sale date."""
    line_updates = point_in_time.build_line_updates(*_read_fact_loads(spark, data_dir))
    return point_in_time.flag_prices_as_of(
        line_updates, read_table(spark, data_dir, "product_loads")
    )


def revenue_by_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by customer type as of the sale date and by current type."""
    purchases, invoices = _read_fact_loads(spark, data_dir)
    sales = match_sales(
        facts.get_latest_purchases(purchases), facts.get_latest_invoices(invoices)
    )
    snapshots = get_latest_per_load(
        read_table(spark, data_dir, CUSTOMERS.loads), CUSTOMERS
    )
    return point_in_time.revenue_by_type_as_of(
        sales, build_scd2_versions(snapshots, CUSTOMERS)
    )


def revenue_restatement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare daily revenue as of the January 2016 close with revenue restated by later loads."""
    line_updates = point_in_time.build_line_updates(*_read_fact_loads(spark, data_dir))
    return point_in_time.compute_restatement(line_updates, **options)


def star_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extract as a star schema and read it back denormalized."""
    database = generate_temp_database_name()
    star.build_star_schema(
        spark,
        read_extract(spark, data_dir),
        create_scratch_dir(spark, "star"),
        database,
    )
    return star.read_denormalized_star(spark, database)


def _build_temp_warehouse(
    spark: SparkSession, data_dir: str, runs: int
) -> tuple[TableStore, str]:
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    database = generate_temp_database_name()
    for loads in iter_load_batches(read_loads(spark, data_dir), runs):
        store = build.apply_loads(spark, RetailTables(*loads), warehouse_dir, database)
    return store, database


def warehouse_build(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Build all layers from the loads and summarize by month, category and customer type."""
    _, database = _build_temp_warehouse(spark, data_dir, runs)
    return star.build_monthly_summary(spark, database)


def warehouse_test_report(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Build the warehouse and report the violations of each data quality test after each load."""
    store, _ = _build_temp_warehouse(spark, data_dir, runs)
    return store.read(REPORT_TABLE)


def warehouse_load_rollback(
    spark: SparkSession, data_dir: str, day: date = date(2016, 2, 1)
) -> DataFrame:
    """Build the warehouse, roll back one day's loads and return the affected lines."""
    store_before, database = _build_temp_warehouse(spark, data_dir, runs=1)
    store_after = build.withdraw_loads(spark, store_before.root, database, [day])
    return star.get_changed_lines(
        star.read_lines_snapshot(store_before), star.read_lines_snapshot(store_after)
    )


def delivery_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid archived deliveries, rerun the last at 05:00 and return lines with their audit trail."""
    records = read_table(spark, data_dir, "csv_records")
    raw_dir = restore_files(records)
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    database = generate_temp_database_name()
    last_loaded_date = None

    def ingest_delivery(run_date: date, hour: int) -> TableStore:
        load_at = datetime.combine(run_date, time(hour))
        return build.load_delivery(
            spark, f"{raw_dir}/{run_date}", warehouse_dir, database, load_at
        )

    for run_date in list_run_dates(records):
        try:
            ingest_delivery(run_date, hour=0)
            last_loaded_date = run_date
        except ExtractError as error:
            log.warning("the delivery of %s was refused: %s", run_date, error)
    if last_loaded_date:
        store = ingest_delivery(last_loaded_date, hour=5)
    else:
        empty_loads = RetailTables(
            *(create_literal_df(spark, [], SCHEMAS[name]) for name in LOAD_TABLES)
        )
        store = build.apply_loads(spark, empty_loads, warehouse_dir, database)
    return star.read_warehouse_lines(spark, database).join(
        raw_layer.get_line_audit_trail(store), list(LINE_KEY)
    )
