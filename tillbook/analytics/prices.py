"""Price analytics that separate price changes from real growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    product,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import sum_money, price_flag, safe_divide
from tillbook.operators.joins import join_dimension


def category_price_index(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's chained monthly index of paid prices and revenue at first-month prices.

    Returns and invalid prices are excluded. A month's `link` is the Fisher index of the products
    that also sold in the category's previous month with sales, or 1 if there are none.
    """
    categorised_products = products.filter(col("category").isNotNull()).select(
        "product_id", "category", "price"
    )
    monthly_sales = (
        join_dimension(
            sales.filter(col("quantity") > 0),
            categorised_products,
            "product_id",
            "inner",
        )
        .filter(price_flag("price") == "valid")
        .groupBy(
            "category",
            "product_id",
            truncate_to_month("invoice_date").alias("sale_month"),
        )
        .agg(
            F.sum(col("quantity").cast("double")).alias("units"),
            sum_money("line_total").alias("revenue"),
        )
        .withColumn("paid", safe_divide("revenue", "units"))
    )
    product_window = Window.partitionBy("product_id").orderBy("sale_month")
    previous = col("old")
    unit_price = col("paid")
    units = col("units")
    laspeyres_index = F.sum(unit_price * previous.units) / F.sum(
        previous.paid * previous.units
    )
    paasche_index = F.sum(unit_price * units) / F.sum(previous.paid * units)
    # Group products by their previous sale month; at most one group matches the category's.
    product_groups = (
        monthly_sales.withColumn(
            "old", lag(struct("sale_month", units, unit_price)).over(product_window)
        )
        .groupBy("category", "sale_month", previous.sale_month.alias("old_month"))
        .agg(
            count("*").alias("products"),
            F.sum("revenue").alias("revenue"),
            sqrt(laspeyres_index * paasche_index).alias("link"),
        )
    )
    category_window = Window.partitionBy("category").orderBy(unix_date("sale_month"))
    previous_month = F.max("sale_month").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_matched = col("matched")
    return (
        product_groups.withColumn("matched", col("old_month") == previous_month)
        .groupBy("category", "sale_month")
        .agg(
            zeroifnull(F.sum(when(is_matched, col("products")))).alias(
                "matched_products"
            ),
            sum_money("revenue").alias("revenue"),
            coalesce(F.max(when(is_matched, col("link"))), lit(1.0)).alias("link"),
        )
        .withColumn("price_index", 100 * product("link").over(category_window))
        .withColumn("real_revenue", 100 * safe_divide("revenue", "price_index"))
    )


def revenue_bridge(
    sales: DataFrame,
    products: DataFrame,
    base_year: int = 2014,
    target_year: int = 2015,
) -> DataFrame:
    """Decompose each category's change from `base_total` to `target_total` into four additive effects.

    Products with a positive number of units, net of returns, in both years are comparable. Their
    revenue is adjusted in three steps: to the target year's total units (`volume_effect`), to each
    product's share of them (`mix_effect`) and to the target year's prices (`price_effect`). All other
    products make up the `range_effect`. Products missing from `products` get a null category.
    """
    invoice_year = F.year("invoice_date")
    agg_exprs = []
    for period, year in (("base", base_year), ("target", target_year)):
        units = F.sum(when(invoice_year == year, col("quantity").cast("double")))
        total = sum_money(when(invoice_year == year, col("line_total")))
        agg_exprs += units.alias(f"{period}_units"), total.alias(period)
    product_totals = (
        sales.filter(invoice_year.isin(base_year, target_year))
        .groupBy("product_id")
        .agg(*agg_exprs)
    )
    base, target = col("base"), col("target")
    base_units = col("base_units")
    target_units = col("target_units")
    is_comparable = coalesce((base_units > 0) & (target_units > 0), lit(False))

    def sum_comparable(value: Column) -> Column:
        return F.sum(when(is_comparable, value)).cast("double")

    volume_adjusted = sum_comparable(base) * safe_divide(
        sum_comparable(target_units), sum_comparable(base_units)
    )
    mix_adjusted = sum_comparable(base * safe_divide(target_units, base_units))
    return (
        product_totals.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("category")
        .agg(
            sum_money(base).alias("base_total"),
            zeroifnull(volume_adjusted - sum_comparable(base)).alias("volume_effect"),
            zeroifnull(mix_adjusted - volume_adjusted).alias("mix_effect"),
            zeroifnull(sum_comparable(target) - mix_adjusted).alias("price_effect"),
            sum_money(when(~is_comparable, target - base)).alias("range_effect"),
            sum_money(target).alias("target_total"),
        )
    )
