"""Standard reports over the extract in a data directory.

Keyword options, such as `k`, `share` or `base_year`, are forwarded to the underlying analysis.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import customers, prices, products, retention, revenue
from tillbook.cleaning.queries import (
    clean_bookings,
    clean_customers,
    clean_products,
    clean_purchases,
    clean_sales,
    priced_products,
)
from tillbook.cleaning.sales import match_sales, with_cent_price
from tillbook.cleaning.tables import deduplicate_purchases
from tillbook.sources.tables import read_table


def month_share_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's revenue and its share of annual revenue."""
    return revenue.month_share_of_year(clean_sales(spark, data_dir))


def year_over_year_by_month(
    spark: SparkSession,
    data_dir: str,
    category: str = revenue.FOCUS_CATEGORY,
    **options
) -> DataFrame:
    """Compare one category's monthly revenue in 2015 against 2014."""
    catalogue = clean_products(spark, data_dir)
    facts = [
        revenue.filter_by_category(
            read_table(spark, data_dir, name), catalogue, category
        )
        for name in ("raw_purchases", "raw_invoice_items")
    ]
    return revenue.year_over_year_by_month(match_sales(*facts), **options)


def revenue_pivot_by_year(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Pivot each category's monthly revenue by year, with year-over-year growth."""
    sales = clean_sales(spark, data_dir)
    return revenue.category_pivot(sales, clean_products(spark, data_dir), **options)


def like_for_like_products(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare monthly revenue between two years, split into comparable, new and dropped products."""
    sales = clean_sales(spark, data_dir)
    return revenue.like_for_like(sales, clean_products(spark, data_dir), **options)


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounts and overcharges against the list price, per month and category."""
    return revenue.discount_depth(
        clean_sales(spark, data_dir), priced_products(spark, data_dir)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, invoices and customers by year, category and customer type, with all subtotals."""
    return revenue.revenue_cube(
        clean_sales(spark, data_dir),
        clean_customers(spark, data_dir),
        clean_products(spark, data_dir),
    )


def top_customers_by_avg_check(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the top ten buyers of more than 5 and fewer than 100 units by average order value."""
    sales = clean_sales(spark, data_dir)
    return customers.top_customers_by_avg_order_value(
        sales, clean_customers(spark, data_dir), **options
    )


def top_buyers_in_month(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the five wholesalers who bought the most units in December 2015."""
    purchases = read_table(spark, data_dir, "raw_purchases")
    return customers.top_buyers_in_month(
        purchases, clean_customers(spark, data_dir), **options
    )


def top_buyers_every_month(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top five buyers by units for each month and customer type."""
    purchases = clean_purchases(spark, data_dir)
    return customers.rank_top_buyers_by_month(
        purchases, clean_customers(spark, data_dir), **options
    )


def customers_under_spend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return customers who spent at most 20,000 at whole-cent prices, including those with no purchases."""
    sales = with_cent_price(clean_sales(spark, data_dir))
    return customers.under_spend(sales, clean_customers(spark, data_dir), **options)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and revenue by quintile across all buyers."""
    return customers.rfm_scores(clean_sales(spark, data_dir))


def cumulative_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers per type and month, with a running total."""
    bookings = clean_bookings(spark, data_dir)
    return retention.cumulative_new_customers(
        bookings, clean_customers(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute monthly active customers and retention for the December 2014 first-purchase cohort."""
    return retention.cohort_retention(clean_bookings(spark, data_dir), **options)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention of every first-purchase cohort."""
    return retention.retention_matrix(clean_bookings(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's buyers and revenue into new, retained and won-back customers."""
    return retention.new_vs_returning(clean_sales(spark, data_dir))


def rolling_active_customers(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Count distinct buyers per day, over the trailing 7 and 28 days, and cumulatively."""
    return retention.rolling_active_customers(
        clean_bookings(spark, data_dir), **options
    )


def top_decile_products(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return products whose revenue is at or above the 90th percentile of their category."""
    sales = clean_sales(spark, data_dir)
    return products.get_top_percentile_products(
        sales, clean_products(spark, data_dir), **options
    )


def pareto_products(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top products that together make up at most 70% of revenue at whole-cent prices."""
    sales = with_cent_price(clean_sales(spark, data_dir))
    return products.pareto(sales, clean_products(spark, data_dir), **options)


def pareto_by_category(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank products within each category, flagging those that make up the top 70% of revenue."""
    sales = clean_sales(spark, data_dir)
    return products.pareto_by_category(
        sales, clean_products(spark, data_dir), **options
    )


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return products.match_returns(clean_purchases(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales, refunds and the return rate per month and category."""
    return products.return_rates(
        clean_sales(spark, data_dir), clean_products(spark, data_dir)
    )


def product_sales_gaps(
    spark: SparkSession, data_dir: str, table: str = "outlet_purchases", **options
) -> DataFrame:
    """Find past and ongoing sales gaps that suggest a product stock-out in one shop."""
    return products.find_sales_gaps(
        deduplicate_purchases(read_table(spark, data_dir, table)), **options
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly index of paid prices and its revenue in constant prices."""
    sales = clean_sales(spark, data_dir)
    return prices.category_price_index(sales, priced_products(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Decompose each category's growth from 2014 to 2015 into volume, mix, price and range effects."""
    sales = clean_sales(spark, data_dir)
    return prices.revenue_bridge(sales, clean_products(spark, data_dir), **options)


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to a second purchase, accounting for right-censored customers."""
    bookings = clean_bookings(spark, data_dir)
    return retention.second_purchase_curve(bookings, clean_customers(spark, data_dir))
