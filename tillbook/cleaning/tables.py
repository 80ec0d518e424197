"""Cleaning rules: aggregate split lines, deduplicate by key and flag price anomalies.

The `per` parameter lists extra grouping columns, such as a load time or delivery date. Each group
is cleaned independently in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_date

from tillbook.functions.money import TOTAL_TYPE, decimal_literal, price_flag, unit_price
from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import deduplicate_keep_last
from tillbook.operators.shares import spread
from tillbook.retail import BOOKED_LINE_KEY, LINE_KEY, RetailTables


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the last row per customer in file order. Null IDs count as one customer."""
    return deduplicate_keep_last(customers, ["customer_id"], ["row_no"]).drop("row_no")


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the last row per product in file order, with list price. Null IDs count as one product."""
    return deduplicate_keep_last(products, ["product_id"], ["row_no"]).drop("row_no")


def aggregate_purchases(purchases: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum quantity by line and booking, dropping rows with a null key column."""
    return (
        spread(purchases.filter(all_not_null(BOOKED_LINE_KEY)), *LINE_KEY)
        .groupBy(*per, *BOOKED_LINE_KEY)
        .agg(sum_or_zero("quantity").alias("quantity"))
    )


def of_winning_booking(name: str) -> Column:
    """Aggregate a column to its value in the booking with the latest date, then highest customer ID.

    Date and customer ID are packed into one decimal sort key. Unlike a struct it has a fixed
    width, so Spark can use hash aggregation instead of sorting the fact table.
    """
    if name == "invoice_date":
        return F.max(name).alias(name)
    sort_key = unix_date("invoice_date") * decimal_literal(2**64) + col("customer_id")
    return max_by(name, sort_key).alias(name)


def _select_booking_per_line(bookings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    keys = [*per, *LINE_KEY]
    agg_exprs = (
        of_winning_booking(name) for name in bookings.columns if name not in keys
    )
    return spread(bookings, *LINE_KEY).groupBy(keys).agg(*agg_exprs)


def deduplicate_purchases(purchases: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep the latest booking for each line, with the quantity of that booking only."""
    return _select_booking_per_line(aggregate_purchases(purchases, per), per)


def deduplicate_bookings(purchases: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate like `deduplicate_purchases`, but omit the quantity to save one aggregation."""
    valid_rows = purchases.filter(all_not_null(BOOKED_LINE_KEY)).select(
        *per, *BOOKED_LINE_KEY
    )
    return _select_booking_per_line(valid_rows, per)


def aggregate_invoices(invoices: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum quantity and amount by line, dropping rows with a null key column."""
    return (
        spread(invoices.filter(all_not_null(LINE_KEY)), *LINE_KEY)
        .groupBy(*per, *LINE_KEY)
        .agg(
            sum_or_zero("quantity").alias("quantity"),
            sum_or_zero("line_total").cast(TOTAL_TYPE).alias("line_total"),
        )
    )


def with_unit_price(lines: DataFrame) -> DataFrame:
    return lines.withColumn("price", unit_price())


def with_list_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `list_price` from already deduplicated `products`; null for unmatched products."""
    prices = products.select("product_id", col("price").alias("list_price"))
    return join_dimension(lines, prices, "product_id")


def flag_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `price_flag` to aggregated invoice lines without dropping any rows."""
    priced_lines = with_list_price(lines, products)
    return priced_lines.withColumn("price_flag", price_flag("list_price")).drop(
        "list_price"
    )


def aggregate_table(name: str, df: DataFrame) -> DataFrame:
    """Apply the `roll_up` step to a single table; dimensions are returned unchanged."""
    if name == "invoices":
        return with_unit_price(aggregate_invoices(df))
    return aggregate_purchases(df) if name == "purchases" else df


def roll_up(raw: RetailTables) -> RetailTables:
    """Step 1: aggregate the split rows of both fact tables and derive the unit price."""
    return RetailTables(*(aggregate_table(*table) for table in raw.named().items()))


def deduplicate(rolled_up: RetailTables) -> RetailTables:
    """Step 2: deduplicate by primary key. Aggregated invoices are already unique."""
    return rolled_up._replace(
        customers=deduplicate_customers(rolled_up.customers),
        products=deduplicate_products(rolled_up.products),
        purchases=_select_booking_per_line(rolled_up.purchases),
    )


def flag_anomalies(unique: RetailTables) -> RetailTables:
    """Step 3: flag invoice price anomalies, then drop the list price from products."""
    return unique._replace(
        products=unique.products.drop("price"),
        invoices=flag_prices(unique.invoices, unique.products),
    )


def clean(raw: RetailTables) -> RetailTables:
    """Run all three cleaning steps. Fact rows with unknown customers or products are kept."""
    return flag_anomalies(deduplicate(roll_up(raw)))
