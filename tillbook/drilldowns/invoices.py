"""Invoice and invoice line drill-downs on the extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, desc

from tillbook.cleaning.queries import (
    clean_invoices,
    clean_products,
    clean_sales,
    priced_products,
    rolled_up_invoices,
    unit_prices,
)
from tillbook.cleaning.sales import outer_join_facts, with_cent_price
from tillbook.cleaning.tables import with_list_price
from tillbook.functions.money import TOTAL_TYPE, list_value, sum_money, safe_divide
from tillbook.functions.nulls import all_not_null
from tillbook.operators.joins import join_dimension
from tillbook.retail import LINE_KEY
from tillbook.sources.tables import read_extract, read_table


def incomplete_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null quantity or amount, flagged and zero-filled as in cleaning."""
    value_cols = ["quantity", "line_total"]
    return (
        read_table(spark, data_dir, "raw_invoice_items")
        .filter(~all_not_null(value_cols))
        .withColumns({f"{name}_missing": col(name).isNull() for name in value_cols})
        .fillna(0, value_cols)
    )


def lines_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice lines with product name, category and list price where available."""
    products = priced_products(spark, data_dir).withColumnRenamed("price", "list_price")
    return join_dimension(unit_prices(spark, data_dir), products, "product_id")


def lines_with_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice lines with the date and customer of the matching booking, if any."""
    raw = read_extract(spark, data_dir)
    return outer_join_facts(raw.purchases, raw.invoices).filter(
        col("line_total").isNotNull()
    )


def sales_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that match the product dimension, with their category."""
    categories = clean_products(spark, data_dir).drop("item")
    return join_dimension(
        clean_sales(spark, data_dir), categories, "product_id", "inner"
    )


def line_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's value at list price, discount amount and relative price change."""
    lines = with_list_price(
        rolled_up_invoices(spark, data_dir), priced_products(spark, data_dir)
    )
    list_amount = list_value("list_price")
    return lines.select(
        *LINE_KEY,
        list_amount.cast(TOTAL_TYPE).alias("list_value"),
        (list_amount - col("line_total")).cast(TOTAL_TYPE).alias("discount"),
        (safe_divide("line_total", list_amount) - 1).alias("price_change"),
    )


def cent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's unit price rounded to cents, as used for spend and best-seller reports."""
    lines = with_cent_price(rolled_up_invoices(spark, data_dir))
    return lines.withColumn("price", col("price").cast("decimal(38,2)"))


def lines_in_narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast invoice lines for a database with 32-bit quantities and decimal(10,2) amounts.

    Values that overflow become null.
    """
    return rolled_up_invoices(spark, data_dir).select(
        *LINE_KEY,
        col("quantity").try_cast("int"),
        col("line_total").try_cast("decimal(10,2)"),
    )


def invoice_price_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each invoice has any line with an invalid price."""
    has_invalid_price = bool_or(col("price_flag") == "invalid").alias(
        "has_invalid_price"
    )
    return clean_invoices(spark, data_dir).groupBy("invoice_id").agg(has_invalid_price)


def largest_invoices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` invoices by amount, breaking ties by ascending id."""
    return (
        read_table(spark, data_dir, "raw_invoice_items")
        .filter(all_not_null(LINE_KEY))
        .groupBy("invoice_id")
        .agg(sum_money("line_total").alias("amount"))
        .orderBy(desc("amount"), "invoice_id")
        .limit(k)
    )
