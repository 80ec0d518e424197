"""Revenue by period, category and customer type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, month, when

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import list_value, sum_money, safe_divide
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name
from tillbook.operators.shares import spread
from tillbook.sources.scratch import materialize

# Default category for the year-over-year report.
FOCUS_CATEGORY = "Bakery & Snacks"

_CUBE_GROUPING_BITS = {"year": 4, "category": 2, "customer_type": 1}


def _month_number() -> Column:
    return month("invoice_date").alias("month")


def _amount_in_year(year: int) -> Column:
    return when(F.year("invoice_date") == year, col("line_total"))


def _growth_rate(base_col: str, target_col: str) -> Column:
    return safe_divide(target_col, base_col) - 1


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue for each year and month that has a sale."""
    return sales.groupBy(F.year("invoice_date").alias("year"), _month_number()).agg(
        sum_money("line_total").alias("line_total")
    )


def with_year_total(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.withColumn(
        "year_total", F.sum("line_total").over(Window.partitionBy("year"))
    )


def month_share_of_year(sales: DataFrame) -> DataFrame:
    """Return each month's revenue and its share of the annual total (null if that total is 0)."""
    return (
        with_year_total(monthly_revenue(sales))
        .withColumn("month_share", safe_divide("line_total", "year_total"))
        .drop("year_total")
    )


def filter_by_category(
    facts: DataFrame, products: DataFrame, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Filter fact rows to one category. Safe on raw rows, as `product_id` is part of the line key."""
    product_ids = products.filter(col("category") == category).select("product_id")
    return join_dimension(facts, product_ids, "product_id", "left_semi")


def year_over_year_by_month(
    sales: DataFrame, base_year: int = 2014, target_year: int = 2015
) -> DataFrame:
    """Compare revenue between two years for each calendar month that has a sale in any year."""
    return (
        sales.groupBy(_month_number())
        .agg(
            sum_money(_amount_in_year(base_year)).alias("base_total"),
            sum_money(_amount_in_year(target_year)).alias("target_total"),
        )
        .withColumn("lfl", _growth_rate("base_total", "target_total"))
    )


def pivot_by_year(sales: DataFrame, years: Sequence[int], *keys: str) -> DataFrame:
    """Pivot revenue per `keys` and month into one `y<year>` column per given year, plus `other_years`."""
    invoice_year = F.year("invoice_date")
    other_years_amount = when(~invoice_year.isin(*years), col("line_total"))
    return sales.groupBy(*keys, _month_number()).agg(
        *(sum_money(_amount_in_year(year)).alias(f"y{year}") for year in years),
        sum_money(other_years_amount).alias("other_years"),
    )


def category_pivot(
    sales: DataFrame,
    products: DataFrame,
    base_year: int = 2014,
    target_year: int = 2015,
) -> DataFrame:
    """Pivot monthly revenue by year for each category in `products`, with the growth between years."""
    base_col = f"y{base_year}"
    target_col = f"y{target_year}"
    return (
        pivot_by_year(sales, [base_year, target_year], "product_id")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(
            *(
                sum_money(name).alias(name)
                for name in (base_col, target_col, "other_years")
            )
        )
        .withColumn("growth", _growth_rate(base_col, target_col))
    )


def like_for_like(
    sales: DataFrame,
    products: DataFrame,
    base_year: int = 2014,
    target_year: int = 2015,
) -> DataFrame:
    """Compute revenue growth per category and month for products sold in that month of both years.

    Products sold in only one of the years are totalled separately, as dropped or new.
    """
    base, target = col("base"), col("target")
    is_comparable = base.isNotNull() & target.isNotNull()
    categories = products.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    return (
        sales.filter(F.year("invoice_date").isin(base_year, target_year))
        .groupBy("product_id", _month_number())
        .agg(
            F.sum(_amount_in_year(base_year)).alias("base"),
            F.sum(_amount_in_year(target_year)).alias("target"),
        )
        .join(categories, "product_id")
        .groupBy("category", "month")
        .agg(
            count_if(is_comparable).alias("comparable_products"),
            sum_money(when(is_comparable, base)).alias("base_total"),
            sum_money(when(is_comparable, target)).alias("target_total"),
            sum_money(when(~is_comparable, base)).alias("dropped_total"),
            sum_money(when(~is_comparable, target)).alias("new_total"),
        )
        .withColumn("lfl", _growth_rate("base_total", "target_total"))
    )


def discount_depth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute discounts and overcharges against list value, per month and category.

    Returns, negative amounts and products without a positive list price are excluded.
    """
    priced_products = products.filter(col("price") > 0).select(
        "product_id", "category", "price"
    )
    eligible_sales = sales.filter((col("quantity") > 0) & (col("line_total") >= 0))
    discount = col("list_value") - col("line_total")
    return (
        join_dimension(eligible_sales, priced_products, "product_id", "inner")
        .withColumn("list_value", list_value("price"))
        .groupBy(truncate_to_month("invoice_date").alias("sale_month"), "category")
        .agg(
            count("*").alias("sale_count"),
            count_if(discount > 0).alias("discounted_sales"),
            sum_money("list_value").alias("list_value"),
            sum_money(when(discount > 0, discount)).alias("discount_total"),
            sum_money(when(discount < 0, -discount)).alias("overcharge_total"),
        )
        .withColumn("discount_rate", safe_divide("discount_total", "list_value"))
    )


def revenue_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute sums and exact distinct counts for all grouping sets of year, category and customer type.

    `subtotal_mask` has a bit for each rolled-up dimension: 4, 2 and 1 in that order. A plain cube
    with two distinct counts would shuffle 24 copies of every sale. Here rows are partitioned by
    invoice or customer first, so the expanded copies are deduplicated within the same task.
    """
    categorised = join_dimension(
        sales, products.select("product_id", "category"), "product_id"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("revenue", "quantity")]
    projected = categorised.select(
        *(
            "invoice_id",
            "customer_id",
            F.year("invoice_date").alias("year"),
            "category",
        ),
        *("quantity", col("line_total").alias("revenue")),
    )
    customer_types = customers.select("customer_id", "customer_type")
    facts = materialize(join_dimension(projected, customer_types, "customer_id"))

    # An invoice has at most one sale per product. A customer may have any number, so customer rows
    # are deduplicated before repartitioning to limit skew.
    rows_by_key = {
        "invoice_id": facts.select(*_CUBE_GROUPING_BITS, "invoice_id"),
        "customer_id": facts.select(*_CUBE_GROUPING_BITS, "customer_id").distinct(),
    }
    parts = [_expand_grouping_sets(facts.groupBy(*_CUBE_GROUPING_BITS).agg(*sum_exprs))]
    for key, df in rows_by_key.items():
        parts.append(
            _expand_grouping_sets(spread(df, key, weight=2).distinct()).distinct()
        )
    return (
        union_by_name(parts)
        .groupBy("subtotal_mask", *_CUBE_GROUPING_BITS)
        .agg(
            *sum_exprs,
            count("invoice_id").alias("invoice_count"),
            count("customer_id").alias("customer_count"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once for each of the eight grouping sets."""
    expanded = df.withColumn("subtotal_mask", explode(lit(list(range(8)))))
    mask = col("subtotal_mask")
    return expanded.withColumns(
        {
            dimension: when(mask.bitwiseAND(bit) == 0, col(dimension))
            for dimension, bit in _CUBE_GROUPING_BITS.items()
        }
    )
