"""Joins for fact tables that may be skewed by customer, product or invoice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, greatest, last, struct

from tillbook.operators.rows import union_by_name


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension table with one row per key, tolerating skewed join keys.

    There is no broadcast hint, because every dimension grows with the business. Spark broadcasts
    the dimension if it is small enough; otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits skewed partitions across tasks.

    AQE only optimizes a skewed join if both sides come directly from a shuffle and no downstream
    step relies on its partitioning. Joining on a temporary copy of the key guarantees both.
    """
    keys = [keys] if isinstance(keys, str) else keys
    temp_keys = {f"_lookup_{key}": greatest(key, key) for key in keys}
    attributes = dimension.withColumns(temp_keys).drop(*keys)
    return (
        facts.withColumns(temp_keys)
        .join(attributes, list(temp_keys), how)
        .drop(*temp_keys)
    )


def lookup_as_of(
    lookups: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """For each distinct key and date in `lookups`, return the latest event on or before that date.

    `events` must have at most one row per key and date. Its other columns are returned, all null if
    there is no event yet. Both inputs are unioned into one timeline per key, so the cost is linear
    and each key has at most two rows per calendar day.
    """
    value_cols = [name for name in events.columns if name not in (*keys, date_col)]
    timeline = union_by_name(
        [
            events.select(*keys, date_col, struct(*value_cols).alias("event")),
            lookups.select(*keys, date_col).distinct(),
        ]
    )
    is_lookup = col("event").isNull()
    window = Window.partitionBy(*keys).orderBy(date_col, is_lookup)
    latest_event = last("event", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("latest", latest_event)
        .filter(is_lookup)
        .select(*keys, date_col, "latest.*")
    )
