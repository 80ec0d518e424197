"""Purchase load monitoring: volume anomalies, null keys, late arrivals, resent lines and reruns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lag, struct, when

from tillbook.functions.dates import is_late_arrival
from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.retail import BOOKED_LINE_KEY, LINE_KEY


def monitor_loads(
    loads: DataFrame, grace_days: int = 7, baseline_loads: int = 7
) -> DataFrame:
    """Return one row of quality metrics per `load_at`.

    `volume_ratio` is the row count divided by the mean of the previous `baseline_loads` loads.
    `is_rerun` flags a load identical to the previous one, including duplicate counts. Rows are
    aggregated per load before each window, so window size is bounded by the number of loads.
    """
    row_count = col("rows")
    record_window = Window.partitionBy(*BOOKED_LINE_KEY, "quantity").orderBy("load_at")
    copied_from = when(
        lag(row_count).over(record_window) == row_count,
        lag("load_at").over(record_window),
    )
    line_metrics_df = (
        loads.groupBy("load_at", *BOOKED_LINE_KEY, "quantity")
        .agg(count("*").alias("rows"))
        .withColumn("copied_from", copied_from)
        .groupBy("load_at", *LINE_KEY)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(when(~all_not_null(BOOKED_LINE_KEY), row_count)).alias(
                "null_key_rows"
            ),
            F.sum(when(is_late_arrival(grace_days), row_count)).alias("late_rows"),
            F.sum(when(col("copied_from").isNotNull(), row_count)).alias("copied_rows"),
            F.min("copied_from").alias("copied_from"),
        )
    )

    first_load_at = F.min("load_at").over(Window.partitionBy(*LINE_KEY))
    is_resent = all_not_null(LINE_KEY) & (col("load_at") > first_load_at)
    metric_columns = ("null_key_rows", "late_rows", "resent_rows")
    load_metrics_df = (
        line_metrics_df.withColumn("resent_rows", when(is_resent, row_count))
        .groupBy("load_at")
        .agg(
            F.sum(row_count).alias("rows"),
            *(
                sum_or_zero(name).alias(name)
                for name in (*metric_columns, "copied_rows")
            ),
            F.min("copied_from").alias("copied_from"),
        )
    )

    load_window = Window.orderBy("load_at")
    baseline_row_count = avg(row_count).over(
        load_window.rowsBetween(-baseline_loads, -1)
    )
    is_rerun = (
        (col("copied_rows") == row_count)
        & (col("copied_from") == lag("load_at").over(load_window))
        & (row_count == lag(row_count).over(load_window))
    )
    return load_metrics_df.select(
        "load_at",
        row_count.alias("row_count"),
        *metric_columns,
        (row_count / baseline_row_count).alias("volume_ratio"),
        is_rerun.alias("is_rerun"),
    )


def compute_arrival_delays(loads: DataFrame) -> DataFrame:
    """Count lines by days from invoice date to first arrival, with the cumulative share.

    Use this to decide how long to wait before closing a period.
    """
    first_arrival = F.min(struct("load_at", "invoice_date"))
    running_total = F.sum("line_count").over(Window.orderBy("days_late"))
    return (
        loads.filter(all_not_null(BOOKED_LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            datediff(first_arrival["load_at"], first_arrival["invoice_date"]).alias(
                "days_late"
            )
        )
        .groupBy("days_late")
        .agg(count("*").alias("line_count"))
        .withColumn(
            "share_arrived",
            running_total / F.sum("line_count").over(Window.partitionBy()),
        )
    )
