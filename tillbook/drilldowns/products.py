"""Product and product revenue drill-downs on the extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last

from tillbook.analytics import products
from tillbook.cleaning.queries import clean_products, clean_sales, priced_products
from tillbook.cleaning.sales import with_cent_price
from tillbook.functions.money import sum_money
from tillbook.functions.nulls import all_not_null
from tillbook.operators.rows import union_with_label, top_k_per_group


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list prices used to validate paid prices."""
    products_with_price = priced_products(spark, data_dir).filter(
        all_not_null(["product_id", "price"])
    )
    return products_with_price.select("product_id", col("price").alias("list_price"))


def sorted_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort products by category, then by descending price, with nulls last."""
    return priced_products(spark, data_dir).orderBy(
        asc_nulls_last("category"),
        desc_nulls_last("price"),
        asc_nulls_last("product_id"),
    )


def price_list_ends(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the bottom `k` and top `k` products by price, to spot misplaced decimal points."""
    prices = price_list(spark, data_dir)
    sort_cols = ["list_price", "product_id"]
    extremes = {
        "lowest": top_k_per_group(prices, [], sort_cols, k),
        "highest": top_k_per_group(prices, [], [desc(name) for name in sort_cols], k),
    }
    return union_with_label("side", extremes).select("side", "place", *prices.columns)


def revenue_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product revenue as invoiced and as rounded price * quantity; reports use either."""
    return (
        with_cent_price(clean_sales(spark, data_dir))
        .groupBy("product_id")
        .agg(
            sum_money("line_total").alias("invoiced"),
            sum_money(col("price") * col("quantity")).alias("at_cent_prices"),
        )
    )


def product_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative product revenue, best sellers first, used for the 70% cutoff."""
    sales = with_cent_price(clean_sales(spark, data_dir))
    return products.cumulative_product_revenue(sales, clean_products(spark, data_dir))


def products_against_percentile(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each sold product with its category's revenue percentile (the 90th by default)."""
    sales = clean_sales(spark, data_dir)
    product_revenue = products.revenue_by_product(
        sales, clean_products(spark, data_dir)
    )
    return products.with_category_percentile(product_revenue, **options)
