"""Checks for invalid and outlying paid prices. All functions take aggregated invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, explode, lit, struct, when

from tillbook.cleaning.tables import with_list_price
from tillbook.functions.money import (
    TOTAL_TYPE,
    price_flag,
    price_is_positive,
    quotient_sort_key,
    unit_price,
    unit_price_in_cents,
)
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import exact_percentile
from tillbook.operators.rows import top_k_per_group
from tillbook.retail import LINE_KEY
from tillbook.sources.scratch import materialize


def price_extremes(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` lowest and `k` highest invalid prices with list prices. Nulls rank highest."""
    invalid_df = with_list_price(lines, products).filter(
        price_flag("list_price") == "invalid"
    )
    # Rank both extremes in one pass by inverting the sort key for the "highest" side.
    is_highest = col("side") == "highest"
    total = col("line_total")
    sort_keys = [
        (col("quantity") == 0) != is_highest,
        quotient_sort_key(when(is_highest, -total).otherwise(total), "quantity"),
        *(
            when(is_highest, bitwise_not(name)).otherwise(col(name))
            for name in LINE_KEY
        ),
    ]
    candidates_df = invalid_df.withColumn("side", explode(lit(["lowest", "highest"])))
    ranked_df = top_k_per_group(
        candidates_df.withColumn("key", struct(*sort_keys)), ["side"], ["key"], k
    )
    return ranked_df.select(
        "side", "place", *LINE_KEY, unit_price().alias("price"), "list_price"
    )


def price_alerts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return invalidly priced lines with `price`, `list_price` and the first matching `reason`."""
    list_prices_df = products.select(
        "product_id", col("price").alias("list_price"), lit(True).alias("listed")
    )
    reason = (
        when(col("listed").isNull(), "unknown_product")
        .when(col("list_price").isNull(), "no_list_price")
        .when(col("quantity") == 0, "zero_quantity")
        .when(~price_is_positive(), "not_positive")
        .otherwise("above_list")
    )
    return (
        join_dimension(lines, list_prices_df, "product_id")
        .filter(price_flag("list_price") == "invalid")
        .select(
            *lines.columns,
            unit_price().alias("price"),
            "list_price",
            reason.alias("reason")
        )
    )


def find_price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines priced above `median * factor` or below `median / factor`.

    Uses each product's exact median, so no list price is needed. Prices are rounded to cents, and
    only positive prices are considered.
    """
    price = col("price")
    median = col("median_price")
    prices_df = materialize(
        lines.select(*LINE_KEY, unit_price_in_cents().alias("price"))
    )
    prices_df = prices_df.filter(price > 0)
    medians_df = exact_percentile(prices_df, ["product_id"], "price", 0.5).select(
        "product_id",
        ((col("below") + col("above")) / 2).cast(TOTAL_TYPE).alias("median_price"),
    )
    side = when(price > median * factor, "high").when(price * factor < median, "low")
    return (
        join_dimension(prices_df, medians_df, "product_id", "inner")
        .select(*LINE_KEY, price.cast("decimal(38,2)"), median, side.alias("side"))
        .filter(col("side").isNotNull())
    )
