"""Combine the purchase fact (customer, date) with the invoice fact (quantity, amount) by line.

Aggregating each fact table and joining the results would add a sort-merge join. A union followed
by one aggregation on the line key gives the same result in a single shuffle, with a partition
count that scales with the input size. The functions accept raw or cleaned fact tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tillbook.cleaning.tables import of_winning_booking, aggregate_purchases
from tillbook.functions.money import TOTAL_TYPE, unit_price_in_cents
from tillbook.functions.nulls import all_not_null
from tillbook.operators.rows import union_by_name
from tillbook.operators.shares import spread
from tillbook.retail import BOOKED_LINE_KEY, BOOKING_COLUMNS, LINE_KEY


def _combine_facts(
    purchases: DataFrame, invoices: DataFrame, *extra_cols: str
) -> DataFrame:
    purchase_rows = purchases.filter(all_not_null(BOOKED_LINE_KEY)).select(
        *BOOKED_LINE_KEY, *extra_cols
    )
    invoice_rows = invoices.filter(all_not_null(LINE_KEY)).select(
        *LINE_KEY,
        zeroifnull("quantity").alias("quantity"),
        zeroifnull("line_total").alias("line_total"),
    )
    return (
        spread(union_by_name([purchase_rows, invoice_rows]), *LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(
            *map(of_winning_booking, (*BOOKING_COLUMNS, *extra_cols)),
            F.sum("quantity").alias("quantity"),
            F.sum("line_total").cast(TOTAL_TYPE).alias("line_total"),
        )
    )


def outer_join_facts(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return every line in either fact table, with its booking and invoiced quantity and amount.

    As in a full outer join, columns from the missing side are null.
    """
    return _combine_facts(purchases, invoices)


def match_sales(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the lines present in both purchases and invoices."""
    return outer_join_facts(purchases, invoices).filter(
        all_not_null(["invoice_date", "line_total"])
    )


def with_cent_price(sales: DataFrame) -> DataFrame:
    """Add the unit `price` at cent precision, as in the typed tables; null when quantity is 0."""
    return sales.withColumn("price", unit_price_in_cents())


def reconcile(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the `outer_join_facts` result with both quantities and a `match_status` column."""
    aggregated = aggregate_purchases(purchases).withColumnRenamed(
        "quantity", "purchase_quantity"
    )
    purchase_qty = col("purchase_quantity")
    invoice_qty = col("invoice_quantity")
    status = (
        when(invoice_qty.isNull(), "purchase_only")
        .when(purchase_qty.isNull(), "invoice_only")
        .when(purchase_qty == invoice_qty, "matched")
        .otherwise("quantity_differs")
    )
    return (
        _combine_facts(aggregated, invoices, "purchase_quantity")
        .withColumnRenamed("quantity", "invoice_quantity")
        .withColumn("match_status", status)
    )
