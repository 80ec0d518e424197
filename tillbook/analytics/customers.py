"""Customer analytics: rankings, spend and RFM scores."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
)

from tillbook.cleaning.tables import deduplicate_purchases
from tillbook.functions.dates import truncate_to_month, shift_month
from tillbook.functions.money import (
    TOTAL_TYPE,
    decimal_literal,
    sum_money,
    quotient_sort_key,
    safe_divide,
)
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import running_totals
from tillbook.operators.rows import top_k_per_group
from tillbook.retail import CUSTOMER_TYPES
from tillbook.session import create_literal_df
from tillbook.sources.scratch import materialize


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate invoice count, units, revenue, average order value and last sale date by customer."""
    return (
        sales.groupBy("customer_id")
        .agg(
            count_distinct("invoice_id").alias("invoice_count"),
            F.sum("quantity").alias("quantity"),
            sum_money("line_total").alias("revenue"),
            F.max("invoice_date").alias("last_sale"),
        )
        .withColumn("avg_check", safe_divide("revenue", "invoice_count"))
    )


def filter_customers_by_units(
    sales: DataFrame, min_units: int = 5, max_units: int = 100
) -> DataFrame:
    """Return totals for customers who bought more than `min_units` and fewer than `max_units`."""
    units = col("quantity")
    return customer_totals(sales).filter((units > min_units) & (units < max_units))


def top_customers_by_avg_order_value(
    sales: DataFrame,
    customers: DataFrame,
    min_units: int = 5,
    max_units: int = 100,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` customers within the unit range by average order value.

    Ties are broken by ascending customer id.
    """
    ranked = filter_customers_by_units(sales, min_units, max_units).orderBy(
        quotient_sort_key("revenue", "invoice_count").desc(), "customer_id"
    )
    top_rows = ranked.select("customer_id", "avg_check").take(k)
    ranked_rows = [(rank, *row) for rank, row in enumerate(top_rows)]
    top_customers = create_literal_df(
        sales.sparkSession,
        ranked_rows,
        "place int, customer_id bigint, avg_check double",
    )
    # Push the top ids down to the scan as a filter to avoid shuffling the customers table.
    customer_details = customers.filter(
        col("customer_id").isin([row.customer_id for row in top_rows])
    )
    return (
        top_customers.join(customer_details, "customer_id", "left")
        .orderBy("place")
        .limit(k)
        .drop("place")
    )


def purchases_in_month(purchases: DataFrame, month: date) -> DataFrame:
    """Return the deduplicated purchases for one calendar month, from raw or clean rows.

    An earlier record can never supersede one in the month, so earlier rows are filtered out before
    deduplication. A later record can, so the upper date bound is applied afterwards.
    """
    invoice_date = col("invoice_date")
    candidates = purchases.filter(invoice_date >= shift_month(month, 0))
    return deduplicate_purchases(candidates).filter(
        invoice_date < shift_month(month, 1)
    )


def top_buyers_in_month(
    purchases: DataFrame,
    customers: DataFrame,
    customer_type: str = "wholesaler",
    month: date = date(2015, 12, 1),
    k: int = 5,
) -> DataFrame:
    """Return the top `k` customers of one type by units bought in a month, net of returns."""
    customers_of_type = customers.filter(col("customer_type") == customer_type)
    return (
        purchases_in_month(purchases, month)
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("quantity"))
        .join(customers_of_type, "customer_id", "left_semi")
        .orderBy(desc("quantity"), "customer_id")
        .limit(k)
    )


def rank_top_buyers_by_month(
    purchases: DataFrame, customers: DataFrame, k: int = 5
) -> DataFrame:
    """Rank the top `k` buyers by units per month and valid customer type, with their unit share."""
    group_keys = ["invoice_month", "customer_type"]
    buyers = (
        purchases.groupBy(
            truncate_to_month("invoice_date").alias("invoice_month"), "customer_id"
        )
        .agg(F.sum("quantity").alias("quantity"))
        .join(
            customers.filter(col("customer_type").isin(*CUSTOMER_TYPES)), "customer_id"
        )
    )
    totals = buyers.groupBy(*group_keys).agg(F.sum("quantity").alias("all_units"))
    share = safe_divide("quantity", "all_units").alias("unit_share")
    return (
        top_k_per_group(buyers, group_keys, [desc("quantity"), "customer_id"], k)
        .join(totals, group_keys)
        .select(*group_keys, "place", "customer_id", "quantity", share)
    )


def get_high_spend_customers(
    priced_sales: DataFrame, threshold: Decimal | float = 20_000
) -> DataFrame:
    """Return customers whose spend, the sum of `price` times `quantity`, exceeds `threshold`."""
    return (
        priced_sales.groupBy("customer_id")
        .agg(F.sum(col("price") * col("quantity")).cast(TOTAL_TYPE).alias("spend"))
        .filter(col("spend") > decimal_literal(threshold))
    )


def under_spend(
    priced_sales: DataFrame, customers: DataFrame, threshold: Decimal | float = 20_000
) -> DataFrame:
    """Return the `customers` who spent at most `threshold`, including those with no purchases."""
    valid_customers = customers.filter(col("customer_id").isNotNull())
    return valid_customers.join(
        get_high_spend_customers(priced_sales, threshold), "customer_id", "left_anti"
    )


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute recency, invoice count, revenue and average order value per customer.

    Recency is the number of days from the customer's last sale to the latest sale in the data.
    """
    totals = materialize(customer_totals(sales).drop("quantity"))
    as_of_date = lit(totals.agg(F.max("last_sale")).first()[0]).cast("date")
    recency = datediff(as_of_date, "last_sale").alias("recency_days")
    return totals.select(
        "customer_id", recency, "invoice_count", "revenue", "avg_check"
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score recency, frequency and revenue from 1 to 5 by the share of customers ranked lower."""
    metrics = compute_rfm_metrics(sales)
    lower_ranked_count = col("buyers_running") - col("buyers")
    quintile = (
        1 + call_function("div", 5 * lower_ranked_count, col("buyers_total"))
    ).cast("int")
    scored = metrics
    for score_col, metric_col, lower_is_better in [
        ("r_score", "recency_days", True),
        ("f_score", "invoice_count", False),
        ("m_score", "revenue", False),
    ]:
        cumulative_counts = running_totals(
            metrics, [], metric_col, {"buyers": count("*")}, descending=lower_is_better
        )
        scored = join_dimension(
            scored,
            cumulative_counts.select(metric_col, quintile.alias(score_col)),
            metric_col,
        )
    return scored
