"""Type 2 slowly changing dimensions (SCD2), with one row per version and its validity period.

A version starts whenever a key's attributes differ from its previous load. A key that is missing
from a load is not deleted.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.operators.rows import deduplicate_keep_last
from tillbook.sources.load_log import LoadBatch, get_logged_load_times
from tillbook.sources.merge import merge
from tillbook.sources.scratch import materialize, temporary_copies
from tillbook.sources.store import TableStore
from tillbook.warehouse.raw_layer import get_active_loads, append_new_loads


class Dimension(NamedTuple):
    """A dimension's key, tracked attributes, and raw, history and current table names."""

    key: str
    attributes: tuple[str, ...]
    loads: str
    history: str
    current: str


CUSTOMERS = Dimension(
    key="customer_id",
    attributes=("customer_type",),
    loads="customer_loads",
    history="customer_history",
    current="dim_customers",
)
PRODUCTS = Dimension(
    key="product_id",
    attributes=("item", "category", "price"),
    loads="product_loads",
    history="product_history",
    current="dim_products",
)


def get_latest_per_load(loads: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the last row for each non-null key in each load."""
    key = dimension.key
    attributes = dimension.attributes
    valid_rows = loads.filter(col(key).isNotNull())
    return deduplicate_keep_last(valid_rows, [key, "load_at"], ["row_no"]).select(
        key,
        *attributes,
        *(col("load_at").alias(name) for name in ("valid_from", "last_seen_at")),
    )


def build_scd2_versions(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Collapse per-load snapshots into SCD2 versions. The input may include stored versions.

    `valid_to` is exclusive. The current version has a null `valid_to` and carries the key's
    `last_seen_at`.
    """
    key_window = Window.partitionBy(dimension.key)
    ordered_window = key_window.orderBy("valid_from")
    attributes = struct(*dimension.attributes)
    changes = snapshots.withColumns(
        {
            "unchanged": attributes.eqNullSafe(lag(attributes).over(ordered_window)),
            "key_seen_at": F.max("last_seen_at").over(key_window),
        }
    ).filter(~col("unchanged"))
    valid_to = lead("valid_from").over(ordered_window)
    return changes.select(
        dimension.key,
        "valid_from",
        valid_to.alias("valid_to"),
        row_number().over(ordered_window).alias("version_no"),
        *dimension.attributes,
        when(valid_to.isNull(), col("key_seen_at")).alias("last_seen_at"),
    )


def current(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the current version of each key."""
    current_versions = history.filter(col("valid_to").isNull())
    return current_versions.select(
        dimension.key, *dimension.attributes, "valid_from", "last_seen_at"
    )


def extend_history(
    store: TableStore, dimension: Dimension, new_loads: LoadBatch
) -> None:
    """Update the history and current tables with newly ingested loads.

    A late-arriving load can split a version that later loads confirmed. The raw layer is read only
    in that case, to replay it from the late load onward.
    """
    loads, load_times = new_loads
    if not load_times and dimension.history in store:
        return
    if (
        load_times
        and get_logged_load_times(store, dimension.loads)[-len(load_times) :]
        != load_times
    ):
        active_loads = get_active_loads(store, dimension.loads).rows
        loads = active_loads.filter(
            col("load_at") >= timestamp_ntz_literal(load_times[0])
        )
    batch = materialize(get_latest_per_load(loads, dimension))
    merge(
        store,
        dimension.history,
        batch,
        [dimension.key],
        lambda df: build_scd2_versions(df, dimension),
    )
    store.replace(dimension.current, current(store.read(dimension.history), dimension))


def rebuild_history(store: TableStore, dimension: Dimension) -> None:
    """Rebuild the history and current tables from the active loads in the raw layer."""
    del store.tables[dimension.history]
    extend_history(store, dimension, get_active_loads(store, dimension.loads))


@temporary_copies()
def track_dimension(
    spark: SparkSession, dimension: Dimension, loads: DataFrame, table_dir: str
) -> TableStore:
    """Ingest a dimension's new loads and update its history as a standalone job."""
    store = TableStore(spark, table_dir)
    extend_history(store, dimension, append_new_loads(store, dimension.loads, loads))
    store.commit()
    return store
