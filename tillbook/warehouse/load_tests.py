"""Incremental data tests that cover the warehouse after each load without rescanning its facts.

Whether a line fails depends on the dimensions, so a new customer or price can resolve earlier
violations. The warehouse therefore stores *line counts*: how many lines reference each ID, and how
many require each minimum list price. A run updates the counts for the affected lines and joins them
to the dimension histories. This yields violation count deltas, which are summed into the report.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    last,
    lit,
    map_from_arrays,
    split,
    struct,
    when,
)

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import min_valid_list_price
from tillbook.functions.nulls import all_not_null
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name
from tillbook.operators.shares import spread
from tillbook.quality.duplicates import repeated_keys
from tillbook.retail import CUSTOMER_TYPES, LINE_KEY
from tillbook.session import create_literal_df, together
from tillbook.sources.scratch import materialize
from tillbook.sources.store import TableStore
from tillbook.warehouse.history import CUSTOMERS, PRODUCTS, Dimension

REPORT_TABLE = "test_report"
COUNTS_TABLE = "test_tallies"

# Each test is named table.column.kind.
TEST_NAMES = (
    "customers.customer_type.not_null",
    "products.item.not_null",
    "products.category.not_null",
    "products.price.not_null",
    "customers.customer_id.unique",
    "products.product_id.unique",
    "fact.line_key.unique",
    "customers.customer_type.accepted_values",
    "purchases.customer_id.relationship",
    "purchases.product_id.relationship",
    "invoices.product_id.relationship",
    "invoices.price.custom",
    "fact.match_status.custom",
)
_BUYER, _BOOKED_PRODUCT, _CHARGED_PRODUCT, _PRICE, _MATCH = TEST_NAMES[-5:]

# The line columns that the tests check, and all value columns that feed the unified fact table.
TESTED_COLUMNS = ("customer_id", "quantity", "line_total")
LINE_VALUE_COLUMNS = (*TESTED_COLUMNS, "invoice_date", "purchase_quantity")


def get_report_watermark(store: TableStore) -> datetime | None:
    watermark = store.notes.get(f"{REPORT_TABLE}_up_to")
    return datetime.fromisoformat(watermark) if watermark else None


def reset_report(store: TableStore, after: datetime | None = None) -> None:
    """Drop the line counts and rewind the report watermark to the reported load at `after`.

    By default, the entire report is dropped. In either case, the next `extend_report` call needs
    the versions from all loads, including those already reported.
    """
    store.tables.pop(COUNTS_TABLE, None)
    if after:
        store.notes[f"{REPORT_TABLE}_up_to"] = after.isoformat()
    else:
        store.notes.pop(f"{REPORT_TABLE}_up_to", None)
        store.tables.pop(REPORT_TABLE, None)


def find_changed_versions(
    purchases: DataFrame,
    invoices: DataFrame,
    value_columns: Sequence[str] = TESTED_COLUMNS,
) -> DataFrame:
    """Return the versions that change any of `value_columns`, with prior values in `old_` columns.

    Each version comes from either purchases or invoices, and the other source's columns are null.
    `is_first` marks the first version of a line from each source.
    """
    preceding_window = (
        Window.partitionBy(*LINE_KEY)
        .orderBy("load_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_changed = reduce(
        or_, (col(name) != col(f"old_{name}") for name in value_columns)
    )
    previous_value = when(col("is_booking"), col("old_customer_id")).otherwise(
        col("old_quantity")
    )
    versions = union_by_name(
        [purchases.withColumnRenamed("quantity", "purchase_quantity"), invoices]
    )
    return (
        spread(
            versions.select(*LINE_KEY, "load_at", *value_columns), *LINE_KEY, weight=4
        )
        .withColumns(
            {
                f"old_{name}": last(name, ignorenulls=True).over(preceding_window)
                for name in value_columns
            }
        )
        .withColumn("is_booking", all_not_null(["customer_id"]))
        .withColumn("is_first", previous_value.isNull())
        .filter(col("is_first") | has_changed)
    )


def extend_report(
    store: TableStore,
    times: Sequence[datetime],
    versions: DataFrame,
    updated_lines: DataFrame,
) -> None:
    """Append test results for the loads at `times`, which must be sorted and after the watermark.

    `versions` holds the `find_changed_versions` rows not yet included in the line counts. The
    dimensions must be up to date. Duplicate keys can only result from a faulty write, so uniqueness
    is tested once per run, on the current dimensions and on `updated_lines` as read back from the
    fact table.
    """
    load_at = col("load_at")
    if watermark := get_report_watermark(store):
        # Only the total matters for loads already reported, as in the stored line counts.
        versions = versions.withColumn(
            "load_at", when(load_at > timestamp_ntz_literal(watermark), load_at)
        )
    count_deltas = (
        versions.select(
            "load_at", inline(array(*_line_count_deltas(), *_unmatched_count_deltas()))
        )
        .filter(col("rows").isNotNull())
        .withColumn("needed", when(col("test") == _PRICE, min_valid_list_price()))
    )
    count_deltas = materialize(_net(count_deltas, "test", "id", "needed", "load_at"))
    line_counts = (
        union_by_name([count_deltas, store.read(COUNTS_TABLE)])
        if COUNTS_TABLE in store
        else count_deltas
    )

    updated_lines = spread(updated_lines, *LINE_KEY, weight=3)
    duplicates_by_test = {
        "fact.line_key.unique": repeated_keys(updated_lines, LINE_KEY)
    }
    events = []
    for table, dimension in (("customers", CUSTOMERS), ("products", PRODUCTS)):
        history = store.read(dimension.history)
        key = dimension.key
        if watermark:
            history = history.filter(
                coalesce(col("valid_to") > timestamp_ntz_literal(watermark), lit(True))
            )
        events += [
            _build_reference_violation_events(line_counts, history, dimension),
            _build_dimension_violation_events(history, table, dimension),
        ]
        duplicates_by_test[f"{table}.{key}.unique"] = repeated_keys(
            store.read(dimension.current), [key]
        )
    for test, duplicate_keys in duplicates_by_test.items():
        events.append(
            duplicate_keys.select(lit(test).alias("test"), col("copies").alias("rows"))
        )

    violation_deltas, _ = together(
        store.spark,
        _net(union_by_name(events), "load_at", "test").collect,
        lambda: store.replace(COUNTS_TABLE, _net(line_counts, "test", "id", "needed")),
    )
    existing_report = (
        [store.read(REPORT_TABLE).filter(load_at <= timestamp_ntz_literal(watermark))]
        if watermark
        else []
    )
    store.replace(
        REPORT_TABLE,
        union_by_name(
            [*existing_report, _build_report(store, times, violation_deltas)]
        ).coalesce(1),
    )
    if times:
        store.notes[f"{REPORT_TABLE}_up_to"] = times[-1].isoformat()


def _net(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(F.sum("rows").alias("rows")).filter("rows <> 0")


def _build_interval_events(
    df: DataFrame, start: Column, end: Column, rows: Column, *kept: str
) -> DataFrame:
    """Build events that add `rows` at `start` and subtract them at `end`, unless it is null."""
    start_event, end_event = (
        struct(time.alias("load_at"), delta.alias("rows"))
        for time, delta in ((start, rows), (end, -rows))
    )
    events = when(end.isNull(), array(start_event)).otherwise(
        array(start_event, end_event)
    )
    return df.select(*kept, inline(events))


def _count_delta(test: Column, key: Column, rows: Column, prefix: str = "") -> Column:
    """Build a count delta with the new or `old_` invoice values. Null `rows` means no change."""
    invoice_columns = (
        col(f"{prefix}{name}").alias(name) for name in ("quantity", "line_total")
    )
    return struct(
        test.alias("test"), key.alias("id"), *invoice_columns, rows.alias("rows")
    )


def _line_count_deltas() -> list[Column]:
    """Build deltas that replace a line's previous customer or invoice values with the new ones.

    A line's product never changes, so it is counted only for the first version from each source.
    """
    is_booking, is_first, product_id = map(
        col, ("is_booking", "is_first", "product_id")
    )
    product_test = when(is_booking, _BOOKED_PRODUCT).otherwise(_CHARGED_PRODUCT)
    value_test = when(is_booking, _BUYER).otherwise(_PRICE)
    new_id, old_id = (
        when(is_booking, col(name)).otherwise(product_id)
        for name in ("customer_id", "old_customer_id")
    )
    return [
        _count_delta(product_test, product_id, when(is_first, 1)),
        _count_delta(value_test, new_id, lit(1)),
        _count_delta(value_test, old_id, when(~is_first, -1), prefix="old_"),
    ]


def _unmatched_count_deltas() -> list[Column]:
    """Build deltas that count a line as unmatched while only one source has delivered it."""
    is_new_line = col("old_customer_id").isNull() & col("old_quantity").isNull()
    delta = when(is_new_line, 1).when(col("is_first"), -1)
    return [_count_delta(lit(_MATCH), lit(None), delta)]


def _build_reference_violation_events(
    line_counts: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build violation events by joining the line counts to one dimension's history.

    Each counted line is a violation except while a dimension version for its ID satisfies the test.
    Unmatched lines have no ID and are processed with the products, where they never find a match.
    """
    relevant_counts = line_counts.filter(col("test") == _BUYER)
    passes_test = lit(True)
    if "price" in dimension.attributes:
        relevant_counts = line_counts.filter(col("test") != _BUYER)
        passes_test = (col("test") != _PRICE) | (col("needed") <= col("price"))
    rows = col("rows")
    start = greatest("load_at", "valid_from")
    end = col("valid_to")
    resolves_violation = (
        col("valid_from").isNotNull() & passes_test & (end.isNull() | (start < end))
    )
    events = [
        # Each count joins to exactly one current version or no version at all, so it is added once.
        (col("load_at"), when(end.isNull(), rows)),
        (start, when(resolves_violation, -rows)),
        (end, when(resolves_violation & end.isNotNull(), rows)),
    ]
    events = [
        struct(time.alias("load_at"), delta.alias("rows")) for time, delta in events
    ]
    joined = join_dimension(
        relevant_counts, history.withColumnRenamed(dimension.key, "id"), "id"
    )
    return joined.select("test", inline(array(*events))).filter(rows.isNotNull())


def _build_dimension_violation_events(
    history: DataFrame, table: str, dimension: Dimension
) -> DataFrame:
    failure_conditions = {
        f"{table}.{name}.not_null": col(name).isNull() for name in dimension.attributes
    }
    if "customer_type" in dimension.attributes:
        is_accepted = col("customer_type").isin(*CUSTOMER_TYPES)
        failure_conditions[f"{table}.customer_type.accepted_values"] = ~is_accepted
    failed_tests = array_compact(
        array(
            *(when(condition, test) for test, condition in failure_conditions.items())
        )
    )
    violations = history.withColumn("test", explode(failed_tests))
    return _build_interval_events(
        violations, col("valid_from"), col("valid_to"), lit(1), "test"
    )


def _build_report(
    store: TableStore, times: Sequence[datetime], violation_deltas: Sequence
) -> DataFrame:
    """Accumulate violation deltas into per-load test results. Null `load_at` marks the baseline."""
    deltas_by_time = defaultdict(dict)
    for load_at, test, delta in violation_deltas:
        deltas_by_time[load_at][test] = delta
    running_counts = Counter(deltas_by_time.pop(None, {}))
    counts_by_time = {}
    for time in sorted({*times, *deltas_by_time}):
        running_counts.update(deltas_by_time[time])
        counts_by_time[time] = ",".join(
            str(running_counts[test]) for test in TEST_NAMES
        )
    rows = [(time.isoformat(), counts_by_time[time]) for time in times]
    loads = create_literal_df(store.spark, rows, "load_at timestamp_ntz, counts string")
    results = map_from_arrays(
        lit(list(TEST_NAMES)), split("counts", ",").cast("array<bigint>")
    )
    column_names = ("table_name", "column_name", "test_kind")
    return loads.select("load_at", explode(results).alias("test", "violations")).select(
        "load_at",
        *(
            split("test", r"\.")[index].alias(name)
            for index, name in enumerate(column_names)
        ),
        "violations",
        (col("violations") == 0).alias("passed"),
    )
