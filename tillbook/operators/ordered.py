"""Running totals, ranks and exact percentiles over groups too large for one task.

A window ordered by value sorts its whole group in a single task. Here rows are first aggregated by
distinct value, and the values are binned into fixed-width *bands*. Running totals are computed
within each band and then offset by the total of the preceding bands.

Both steps are bounded regardless of the distribution. A band of width 100 holds at most a million
distinct amounts with four decimal places. Populating n bands takes values whose magnitudes sum to
about n * n / 4 band widths, so the band count grows only with the square root of a group's revenue.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, ceil, col, count, desc, floor, struct, when

from tillbook.functions.money import decimal_literal


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Mapping[str, Column],
    *,
    descending: bool = False,
    band_width: int = 100,
) -> DataFrame:
    """Return running totals, with one row per group and distinct non-null value.

    `measures` maps names to additive aggregates such as a count or a sum. Each produces the columns
    `name` (at this value), `name_running` (up to and including it) and `name_total` (group total).
    """
    sort_order = desc if descending else asc
    value_totals = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn(
            "band",
            struct(*group_cols, floor(col(value_col) / band_width).alias("number")),
        )
    )

    group_window = Window.partitionBy(*(col("band")[name] for name in group_cols))
    band_window = group_window.orderBy(sort_order("band.number"))
    band_offsets = (
        value_totals.groupBy("band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "band",
            *(
                (F.sum(m).over(band_window) - col(m)).alias(f"{m}_before")
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
        )
    )

    value_window = Window.partitionBy("band").orderBy(sort_order(value_col))
    running_cols = {
        f"{name}_running": col(f"{name}_before") + F.sum(name).over(value_window)
        for name in measures
    }
    return (
        value_totals.join(band_offsets, "band")
        .withColumns(running_cols)
        .drop("band", *(f"{name}_before" for name in measures))
    )


def exact_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, fraction: Decimal | float
) -> DataFrame:
    """Return the percentile of each group's non-null values, interpolated at `fraction * (n - 1)`.

    `below` and `above` are the values on either side of that position, with the type of
    `value_col`, and `percentile` is the interpolated double. A value in the group is at least the
    percentile if and only if it is at least `above`.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    running_counts = running_totals(df, group_cols, value_col, {"rows": count("*")})
    position = decimal_literal(fraction) * (col("rows_total") - 1)

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("rows_running") > index, col(value_col)))

    bounds = running_counts.groupBy(*group_cols).agg(
        get_value_at(floor(position)).alias("below"),
        get_value_at(ceil(position)).alias("above"),
        F.max(position % 1).cast("double").alias("weight"),
    )
    below, above = col("below"), col("above")
    interpolated = below.cast("double") + (above - below).cast("double") * col("weight")
    return bounds.select(*group_cols, below, above, interpolated.alias("percentile"))
