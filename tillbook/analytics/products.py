"""Product analytics: revenue concentration, returns and stock-out detection."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    lead,
    lit,
    log10,
    struct,
    when,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import sum_money, safe_divide, share_at_most
from tillbook.operators.joins import join_dimension, lookup_as_of
from tillbook.operators.ordered import exact_percentile, running_totals
from tillbook.operators.rows import deduplicate_keep_last
from tillbook.retail import LINE_KEY
from tillbook.sources.scratch import materialize


def revenue_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the `category` and `revenue` of every sold product that has a category."""
    categories = products.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    totals = sales.groupBy("product_id").agg(sum_money("line_total").alias("revenue"))
    return totals.join(categories, "product_id")


def with_category_percentile(
    revenues: DataFrame, fraction: Decimal | float = 0.9
) -> DataFrame:
    """Add the category's revenue `percentile` and an exact `reaches` flag for products at or above it."""
    percentiles = exact_percentile(revenues, ["category"], "revenue", fraction)
    meets_percentile = (col("revenue") >= col("above")).alias("reaches")
    return join_dimension(revenues, percentiles, "category").select(
        *revenues.columns, "percentile", meets_percentile
    )


def get_top_percentile_products(
    sales: DataFrame, products: DataFrame, fraction: Decimal | float = 0.9
) -> DataFrame:
    """Return products at or above a revenue percentile of their category, highest revenue first."""
    return (
        with_category_percentile(revenue_by_product(sales, products), fraction)
        .filter("reaches")
        .select(
            "category",
            "product_id",
            col("revenue").alias("line_total"),
            col("percentile").alias(f"perc_{round(fraction * 100)}"),
        )
        .orderBy("category", desc("line_total"), "product_id")
    )


def cumulative_product_revenue(
    priced_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each catalogue product's revenue, with the running total and the grand total.

    The running total is in descending revenue order and includes ties. Revenue is `price` times
    `quantity`; sales without a price are excluded.
    """
    revenues = (
        priced_sales.filter(col("quantity") != 0)
        .groupBy("product_id")
        .agg(sum_money(col("price") * col("quantity")).alias("revenue"))
        .join(products.select("product_id"), "product_id")
    )
    cumulative_totals = running_totals(
        revenues, [], "revenue", {"sold": F.sum("revenue")}, descending=True
    )
    return join_dimension(revenues, cumulative_totals, "revenue").select(
        "product_id",
        "revenue",
        col("sold_running").alias("running_revenue"),
        col("sold_total").alias("total_revenue"),
    )


def pareto(
    priced_sales: DataFrame, products: DataFrame, share: Decimal | float = 0.7
) -> DataFrame:
    """Return the top products whose cumulative revenue share is at most `share`.

    The product that crosses the threshold is excluded. Ties are included or excluded together.
    """
    is_within_share = share_at_most("running_revenue", "total_revenue", share)
    return (
        cumulative_product_revenue(priced_sales, products)
        .filter(is_within_share)
        .select("product_id")
    )


def pareto_by_category(
    sales: DataFrame, products: DataFrame, share: Decimal | float = 0.7
) -> DataFrame:
    """Compute each product's revenue rank and running share by category, flagging those within `share`."""
    revenues = revenue_by_product(sales, products)
    measures = {"rivals": count("*"), "sold": F.sum("revenue")}
    cumulative_totals = running_totals(
        revenues, ["category"], "revenue", measures, descending=True
    )
    return join_dimension(revenues, cumulative_totals, ["category", "revenue"]).select(
        "product_id",
        "category",
        "revenue",
        (col("rivals_running") - col("rivals") + 1).alias("revenue_rank"),
        safe_divide("sold_running", "sold_total").alias("running_share"),
        share_at_most("sold_running", "sold_total", share).alias("in_top"),
    )


def match_returns(purchases: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before its date.

    Same-day ties are broken by the highest invoice id. Unmatched returns have null origin columns.
    """
    join_keys = ["customer_id", "product_id"]
    invoice_date = col("invoice_date")
    quantity = col("quantity")
    purchases = materialize(purchases)
    returns = purchases.filter(quantity < 0)
    return_keys = returns.select(join_keys).distinct()
    candidates = join_dimension(
        purchases.filter(quantity > 0), return_keys, join_keys, "left_semi"
    )
    origins = deduplicate_keep_last(
        candidates, [*join_keys, "invoice_date"], ["invoice_id"]
    )
    origins = origins.withColumn("origin_date", invoice_date).withColumnsRenamed(
        {"invoice_id": "origin_invoice_id", "quantity": "origin_units"}
    )
    matches = lookup_as_of(returns, origins, join_keys, "invoice_date")
    return join_dimension(returns, matches, [*join_keys, "invoice_date"]).select(
        *LINE_KEY,
        "customer_id",
        invoice_date.alias("return_date"),
        (-quantity).alias("returned_units"),
        "origin_invoice_id",
        "origin_units",
        datediff(invoice_date, "origin_date").alias("days_held"),
    )


def return_rates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross sales, refunds and the return rate per month and category."""
    is_return = col("quantity") < 0
    amount = col("line_total")
    return (
        sales.groupBy(
            truncate_to_month("invoice_date").alias("sale_month"), "product_id"
        )
        .agg(
            F.sum(when(~is_return, amount)).alias("gross_sales"),
            F.sum(when(is_return, -amount)).alias("refunds"),
        )
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("sale_month", "category")
        .agg(*(sum_money(name).alias(name) for name in ("gross_sales", "refunds")))
        .withColumn("return_rate", safe_divide("refunds", "gross_sales"))
    )


def find_sales_gaps(
    purchases: DataFrame, min_surprise: float = 3, prior_days: int = 30
) -> DataFrame:
    """Detect likely stock-outs as statistically significant gaps in a product's sales.

    Time is measured in lines sold by the whole shop, so closed and low-volume days carry little
    weight. A product's sales rate is estimated over its lifetime excluding the gap, smoothed with
    a prior of `prior_days` average days without a sale; this keeps a few sales from implying a
    high rate. `missed_sales` is the expected number of sales during the gap at that rate. A
    `surprise` of 3 means that about one product in 1,000 would ever have such a long gap by
    chance. A gap that lasts until the last trading day is flagged `is_open`; the product may also
    have been discontinued.
    """
    invoice_date = col("invoice_date")
    line_count = col("lines")
    daily_sales = purchases.filter(col("quantity") > 0).groupBy(
        "product_id", invoice_date
    )
    daily_sales = materialize(daily_sales.agg(count("*").alias("lines")))
    running_lines = F.sum(line_count).over(Window.orderBy(invoice_date))
    shop_totals = daily_sales.groupBy(invoice_date).agg(
        F.sum(line_count).alias("lines")
    )
    last_date, total_lines, avg_daily_lines = shop_totals.agg(
        F.max(invoice_date), F.sum(line_count), avg(line_count)
    ).first()
    shop_totals = shop_totals.select(
        invoice_date,
        (running_lines - line_count).alias("opening"),
        running_lines.alias("closing"),
    )

    product_window = Window.partitionBy("product_id")
    gaps = join_dimension(daily_sales, shop_totals, "invoice_date").withColumns(
        {
            "resumed": lead(struct(invoice_date, "opening")).over(
                product_window.orderBy(invoice_date)
            ),
            "life": F.max("closing").over(product_window)
            - F.min("opening").over(product_window),
            "sales": F.sum(line_count).over(product_window),
            "chances": count("*").over(product_window),
        }
    )
    is_open = col("resumed").isNull()
    sale_count = col("sales")
    gap_end = coalesce(date_sub("resumed.invoice_date", 1), lit(last_date))
    gap_lines = coalesce("resumed.opening", lit(total_lines)) - col("closing")
    exposure = (
        col("life")
        - when(is_open, 0).otherwise(gap_lines)
        + prior_days * (avg_daily_lines or 0.0)
    )
    return gaps.select(
        "product_id",
        date_add(invoice_date, 1).alias("gap_start"),
        datediff(gap_end, invoice_date).alias("gap_days"),
        is_open.alias("is_open"),
        (gap_lines / exposure * sale_count).alias("missed_sales"),
        (sale_count * log10(1 + gap_lines / exposure) - log10("chances")).alias(
            "surprise"
        ),
    ).filter(col("surprise") >= min_surprise)
