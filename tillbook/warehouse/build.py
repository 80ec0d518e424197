"""The warehouse job: apply or roll back loads across all layers in a single commit."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.cleaning.sales import reconcile
from tillbook.deliveries.extract import read_delivery
from tillbook.functions.csv_fields import ISO_DATE
from tillbook.functions.dates import truncate_to_month, timestamp_ntz_literal
from tillbook.operators.rows import union_by_name
from tillbook.retail import LINE_KEY, RetailTables
from tillbook.session import run_in_parallel, together
from tillbook.sources.catalog import register_tables
from tillbook.sources.csv_files import with_numeric_row_numbers
from tillbook.sources.load_log import (
    LoadBatch,
    add_to_log,
    is_in_loads,
    get_logged_load_times,
)
from tillbook.sources.merge import read_matching_rows, filter_to_key_range
from tillbook.sources.scratch import materialize, temporary_copies
from tillbook.sources.store import TableStore
from tillbook.sources.tables import FACT_LOAD_TABLES, LOAD_TABLES
from tillbook.warehouse import facts, load_tests, raw_layer, star
from tillbook.warehouse.facts import INVOICES, PURCHASES
from tillbook.warehouse.history import (
    CUSTOMERS,
    PRODUCTS,
    extend_history,
    rebuild_history,
)


@temporary_copies()
def apply_loads(
    spark: SparkSession, loads: RetailTables, warehouse_dir: str, database: str
) -> TableStore:
    """Apply any unprocessed loads to the warehouse and publish its star schema.

    An interrupted run leaves the warehouse unchanged, and the next run picks up the same loads.
    Data test failures are reported per load in `test_report` and do not remove rows. If a load is
    at or before the report watermark, the report is rebuilt from the raw layer.
    """
    store = TableStore(spark, warehouse_dir)
    previous_notes = dict(store.notes)
    new_loads = raw_layer.append_all_source_loads(store, loads)
    if store.notes != previous_notes:
        _apply_loads(store, *new_loads)
        store.commit()
    return _publish(store, database)


@temporary_copies()
def load_delivery(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str,
    database: str,
    load_at: datetime | None = None,
    date_format: str = ISO_DATE,
) -> TableStore:
    """Load the four CSV files in `folder` with the timestamp `load_at` (default: now).

    An invalid delivery raises an ExtractError with the reason, and nothing is loaded. Rerunning
    with the same `load_at` adds nothing; with a later one, it is recorded as a rerun.
    """
    load_timestamp = timestamp_ntz_literal(load_at or datetime.now())
    tables = read_delivery(spark, folder, date_format)
    tables = tables._replace(
        customers=with_numeric_row_numbers(tables.customers),
        products=with_numeric_row_numbers(tables.products),
    )
    loads = RetailTables(*(df.withColumn("load_at", load_timestamp) for df in tables))
    return apply_loads(spark, loads, warehouse_dir, database)


@temporary_copies()
def withdraw_loads(
    spark: SparkSession,
    warehouse_dir: str,
    database: str,
    when: Collection[date | datetime],
) -> TableStore:
    """Roll back the loads from all sources that match the given dates or timestamps.

    Dimension histories, facts, the star schema and the test report are restored as if those loads
    had never arrived. The loads stay in the raw layer, so later runs do not reapply them. The
    rollback is idempotent, and an interrupted run leaves the warehouse unchanged.
    """
    store = TableStore(spark, warehouse_dir)
    if star.FACT_TABLE not in store:
        raise FileNotFoundError(f"{warehouse_dir} holds no warehouse")
    active_times = {
        time for name in LOAD_TABLES for time in get_logged_load_times(store, name)
    }
    active_times.difference_update(get_logged_load_times(store, raw_layer.WITHDRAWN))
    if load_times := [
        time for time in active_times if time in when or time.date() in when
    ]:
        add_to_log(store, raw_layer.WITHDRAWN, load_times)
        active_purchases = raw_layer.get_active_loads(store, "purchase_loads").rows
        together(
            spark,
            lambda: _restore_lines(store, load_times),
            lambda: rebuild_history(store, CUSTOMERS),
            lambda: rebuild_history(store, PRODUCTS),
            lambda: store.replace(
                star.CALENDAR_TABLE, star.build_calendar_dimension(active_purchases)
            ),
        )
        _rebuild_test_report(store, start=min(load_times))
        store.commit()
    return _publish(store, database)


def _publish(store: TableStore, database: str) -> TableStore:
    raw_layer.create_raw_views(store)
    register_tables(store, database, [*star.STAR_TABLES, load_tests.REPORT_TABLE])
    return store


def _apply_loads(
    store: TableStore,
    customers: LoadBatch,
    products: LoadBatch,
    purchases: LoadBatch,
    invoices: LoadBatch,
) -> None:
    load_times = sorted(
        {*customers.times, *products.times, *purchases.times, *invoices.times}
    )
    watermark = load_tests.get_report_watermark(store)
    is_late = watermark and load_times and load_times[0] <= watermark
    versions = _materialize_versions(purchases.rows, invoices.rows)
    if watermark and not is_late:
        changed_versions = materialize(
            _filter_changed_versions(store, versions, since=watermark)
        )
        affected_keys = _union_line_keys([changed_versions])
    else:
        changed_versions, affected_keys = load_tests.find_changed_versions(
            *versions
        ), _union_line_keys(versions)

    def update_fact_tables() -> DataFrame:
        lines = _upsert_lines(store, versions, affected_keys)
        if star.FACT_TABLE not in store:
            store.replace_partitions(
                star.FACT_TABLE, lines, "sale_month", [], order=LINE_KEY
            )
            return store.read(star.FACT_TABLE)
        # Loads never delete lines, so the merged lines contain every affected key exactly once.
        merged_keys = _union_line_keys([lines])
        return _filter_to_affected_lines(
            _replace_lines(store, merged_keys, lines), merged_keys
        )

    existing_calendar = (
        [store.read(star.CALENDAR_TABLE)] if star.CALENDAR_TABLE in store else []
    )
    updated_lines, *_ = together(
        store.spark,
        update_fact_tables,
        lambda: extend_history(store, CUSTOMERS, customers),
        lambda: extend_history(store, PRODUCTS, products),
        lambda: store.replace(
            star.CALENDAR_TABLE,
            star.build_calendar_dimension(
                union_by_name([purchases.rows, *existing_calendar])
            ),
        ),
    )
    if is_late:
        _rebuild_test_report(store, start=load_times[0])
    else:
        load_tests.extend_report(store, load_times, changed_versions, updated_lines)


def _filter_changed_versions(
    store: TableStore, versions: list[DataFrame], since: datetime
) -> DataFrame:
    """Return the versions that change their line's values.

    `versions` must be later than `since` and all stored versions. A line that is resent unchanged
    affects neither the unified fact table nor any test.
    """
    combined_versions = (
        union_by_name(
            [
                batch,
                read_matching_rows(store, name, _union_line_keys(versions), LINE_KEY),
            ]
        )
        for name, batch in zip((PURCHASES, INVOICES), versions)
    )
    changed_versions = load_tests.find_changed_versions(
        *combined_versions, load_tests.LINE_VALUE_COLUMNS
    )
    return changed_versions.filter(col("load_at") > timestamp_ntz_literal(since))


def _rebuild_test_report(store: TableStore, start: datetime) -> None:
    """Replay the raw layer to rebuild all line counts, and the report from `start` onward."""
    loads = [raw_layer.get_active_loads(store, name) for name in LOAD_TABLES]
    load_times = {time for source in loads for time in source.times}
    unaffected_times = {time for time in load_times if time < start}
    versions = _materialize_versions(*(source.rows for source in loads[-2:]))
    changed_versions = load_tests.find_changed_versions(*versions)
    load_tests.reset_report(store, after=max(unaffected_times, default=None))
    load_tests.extend_report(
        store,
        sorted(load_times - unaffected_times),
        changed_versions,
        store.read(star.FACT_TABLE),
    )


def _materialize_versions(purchases: DataFrame, invoices: DataFrame) -> list[DataFrame]:
    versions = [
        facts.build_purchase_versions(purchases),
        facts.build_invoice_versions(invoices),
    ]
    return run_in_parallel(purchases.sparkSession, materialize, versions)


def _union_line_keys(dfs: Collection[DataFrame]) -> DataFrame:
    return union_by_name(df.select(*LINE_KEY) for df in dfs)


def _restore_lines(store: TableStore, load_times: Collection[datetime]) -> None:
    """Rebuild the lines that appear in the given loads from their full raw-layer history."""
    raw_dfs = [store.read(name) for name in FACT_LOAD_TABLES]
    line_keys = materialize(
        _union_line_keys(
            [df.filter(is_in_loads(load_times)) for df in raw_dfs]
        ).distinct()
    )
    matching_dfs = (df.join(line_keys, list(LINE_KEY), "left_semi") for df in raw_dfs)
    versions = _materialize_versions(*matching_dfs)
    affected_keys = _union_line_keys(versions)
    _replace_lines(store, affected_keys, _upsert_lines(store, versions, affected_keys))


def _upsert_lines(
    store: TableStore, versions: list[DataFrame], affected_keys: DataFrame
) -> DataFrame:
    """Upsert the versions into both fact tables, then reconcile and return the affected lines."""
    withdrawn_times = get_logged_load_times(store, raw_layer.WITHDRAWN)
    together(
        store.spark,
        lambda: facts.merge_purchases(store, versions[0], without=withdrawn_times),
        lambda: facts.merge_invoices(store, versions[1], without=withdrawn_times),
    )
    fact_dfs = (
        read_matching_rows(store, name, affected_keys, LINE_KEY)
        for name in (PURCHASES, INVOICES)
    )
    return materialize(
        reconcile(*fact_dfs).withColumn("sale_month", truncate_to_month("invoice_date"))
    )


def _replace_lines(
    store: TableStore, affected_keys: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replace the affected rows of the unified fact with `lines`; return the rewritten partitions.

    Only the month partitions that hold the old or new rows are rewritten. Each is sorted by line
    key, so looking up a load's invoices can skip unrelated row groups.
    """
    old_and_new_lines = union_by_name(
        [lines, _filter_to_affected_lines(store.read(star.FACT_TABLE), affected_keys)]
    )
    months = [
        month
        for (month,) in old_and_new_lines.select("sale_month").distinct().collect()
    ]
    unaffected_lines = store.read_partitions(star.FACT_TABLE, months).join(
        affected_keys, list(LINE_KEY), "left_anti"
    )
    lines = union_by_name([lines, unaffected_lines])
    store.replace_partitions(
        star.FACT_TABLE, lines, "sale_month", months, order=LINE_KEY
    )
    return store.read_partitions(star.FACT_TABLE, months)


def _filter_to_affected_lines(fact: DataFrame, affected_keys: DataFrame) -> DataFrame:
    return filter_to_key_range(fact, affected_keys, "invoice_id").join(
        affected_keys, list(LINE_KEY), "left_semi"
    )
