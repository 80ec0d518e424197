"""Customer acquisition, retention and reactivation.

Each analysis first reduces a customer to one row per active month or day, so per-customer window
partitions are bounded by the date range, regardless of purchase volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    desc,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.dates import (
    truncate_to_month,
    calendar_months_between,
    shift_month,
)
from tillbook.functions.money import sum_money, safe_divide, rounded_share
from tillbook.retail import CUSTOMER_TYPES


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Return each customer's first purchase date."""
    return purchases.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase")
    )


def cumulative_new_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count first-time buyers per non-null customer type and month, with a running total."""
    cumulative_window = Window.partitionBy("customer_type").orderBy(
        "first_purchase_month"
    )
    return (
        first_purchases(purchases)
        .join(customers.filter(col("customer_type").isNotNull()), "customer_id")
        .groupBy(
            "customer_type",
            truncate_to_month("first_purchase").alias("first_purchase_month"),
        )
        .agg(count("*").alias("new_customers"))
        .withColumn("new_customers_cum", F.sum("new_customers").over(cumulative_window))
    )


def retention_matrix(purchases: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for every first-purchase cohort."""
    active_months = purchases.select(
        "customer_id", truncate_to_month("invoice_date").alias("invoice_month")
    )
    cohort_month = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "invoice_month")
        .agg(
            calendar_months_between("cohort_month", "invoice_month").alias(
                "months_since"
            ),
            count("*").alias("active_customers"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", rounded_share("active_customers", "cohort_size"))
    )


def cohort_retention(
    purchases: DataFrame, cohort: date = date(2014, 12, 1)
) -> DataFrame:
    """Return the monthly retention of customers who first bought in the month of `cohort`."""
    return (
        retention_matrix(purchases)
        .filter(col("cohort_month") == shift_month(cohort, 0))
        .select("invoice_month", "active_customers", "retention")
        .orderBy("invoice_month")
    )


def new_vs_returning(sales: DataFrame) -> DataFrame:
    """Split monthly buyers and revenue into new, retained from the previous month, and won back."""
    previous_month = lag("sale_month").over(
        Window.partitionBy("customer_id").orderBy("sale_month")
    )
    status = (
        when(previous_month.isNull(), "new")
        .when(add_months(previous_month, 1) == col("sale_month"), "retained")
        .otherwise("won_back")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("sale_month"))
    return (
        sales.groupBy(
            "customer_id", truncate_to_month("invoice_date").alias("sale_month")
        )
        .agg(F.sum("line_total").alias("revenue"))
        .withColumn("buyer_status", status)
        .groupBy("sale_month", "buyer_status")
        .agg(count("*").alias("customer_count"), sum_money("revenue").alias("revenue"))
        .withColumn("revenue_share", safe_divide("revenue", month_total))
    )


def second_purchase_curve(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the share of first-time buyers who buy again within `days`, per customer type.

    Buyers with no repeat purchase by the last trading day may still make one. They count as
    `at_risk` while observed and are then `censored` (Kaplan and Meier, JASA 1958), so that recent
    customers do not bias the curve downward. Buyers without a valid type are grouped under null.
    """
    # The size of each customer's collected set is bounded by the date range.
    purchase_dates = sort_array(collect_set("invoice_date"))
    buyers = (
        purchases.select("customer_id", "invoice_date")
        .distinct()
        .groupBy("customer_id")
    )
    buyers = buyers.agg(
        F.min("invoice_date").alias("first_day"),
        get(purchase_dates, 1).alias("second_day"),
        F.max("invoice_date").alias("last_day"),
    )
    valid_customers = customers.filter(col("customer_type").isin(*CUSTOMER_TYPES))
    days_to_repurchase = datediff("second_day", "first_day")
    censored_start_date = when(days_to_repurchase.isNull(), col("first_day"))
    durations = (
        buyers.join(valid_customers, "customer_id", "left")
        .groupBy(
            "customer_type",
            days_to_repurchase.alias("wait"),
            censored_start_date.alias("since"),
        )
        .agg(count("*").alias("buyers"), F.max("last_day").alias("last_day"))
    )
    days_observed = datediff(F.max("last_day").over(Window.partitionBy()), "since")
    has_repurchased = col("wait").isNotNull()
    type_window = Window.partitionBy("customer_type")
    at_risk = F.sum(col("returned") + col("censored")).over(
        type_window.orderBy(desc("days"))
    )
    survival_probability = product(1 - safe_divide("returned", "at_risk")).over(
        type_window.orderBy("days")
    )
    return (
        durations.withColumn("days", coalesce("wait", days_observed))
        .groupBy("customer_type", "days")
        .agg(
            F.sum(when(has_repurchased, col("buyers")).otherwise(0)).alias("returned"),
            F.sum(when(has_repurchased, 0).otherwise(col("buyers"))).alias("censored"),
        )
        .withColumn("at_risk", at_risk)
        .withColumn("returned_share", 1 - survival_probability)
    )


def rolling_active_customers(
    purchases: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct buyers for each trading day, over the trailing `spans` of days and cumulatively.

    A visit increments the count on its date and decrements it when the span expires or the customer
    visits again, whichever comes first. The exact distinct counts are running sums of these deltas,
    so the cost does not grow with the length of a span.
    """
    invoice_date = col("invoice_date")
    next_visit = lead(invoice_date).over(
        Window.partitionBy("customer_id").orderBy(invoice_date)
    )
    visits = (
        purchases.select("customer_id", invoice_date)
        .distinct()
        .withColumn("next_visit", next_visit)
        .groupBy(invoice_date, "next_visit")
        .agg(count("*").alias("visitors"))
    )

    end_dates = {
        f"active_{span}d": least(date_add(invoice_date, span), "next_visit")
        for span in spans
    }
    end_dates["customers_so_far"] = col("next_visit")
    events = [
        struct(event_date.alias("invoice_date"), lit(name).alias("event"))
        for name, event_date in {"arrivals": invoice_date, **end_dates}.items()
    ]
    deltas = (
        visits.select(inline(array(*events)), "visitors")
        .filter(invoice_date.isNotNull())
        .groupBy(invoice_date)
        .pivot("event", ["arrivals", *end_dates])
        .sum("visitors")
    )

    def running_sum(name: str) -> Column:
        return zeroifnull(F.sum(name).over(Window.orderBy(invoice_date)))

    counts = {name: running_sum("arrivals") - running_sum(name) for name in end_dates}
    return deltas.withColumns(counts).filter(col("arrivals") > 0).drop("arrivals")
