"""Retail data model shared by all jobs: the four tables, their keys and their accepted values."""

from typing import NamedTuple

from pyspark.sql import DataFrame

# A line is one product on one invoice. This is the primary key of both fact tables.
LINE_KEY = ("invoice_id", "product_id")

# A booking records a line's purchase date and customer. When a line has multiple bookings,
# deduplication keeps the one that sorts last by these columns.
BOOKING_COLUMNS = ("invoice_date", "customer_id")
BOOKED_LINE_KEY = (*LINE_KEY, *BOOKING_COLUMNS)

# Accepted values for the typed tables.
CUSTOMER_TYPES = ("private", "wholesaler")
PRICE_FLAGS = ("valid", "invalid")

PRIMARY_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "purchases": LINE_KEY,
    "invoices": LINE_KEY,
}

# Schemas of the published clean tables.
CLEAN_SCHEMAS = {
    "customers": "customer_id bigint, customer_type string",
    "products": "product_id bigint, item string, category string",
    "purchases": (
        "invoice_id bigint, product_id bigint, invoice_date date, customer_id bigint, "
        "quantity bigint"
    ),
    "invoices": (
        "invoice_id bigint, product_id bigint, quantity bigint, line_total decimal(38,4), "
        "price double, price_flag string"
    ),
}


class RetailTables(NamedTuple):
    """Two dimensions and two facts. Purchases hold customers and dates; invoices hold amounts."""

    customers: DataFrame
    products: DataFrame
    purchases: DataFrame
    invoices: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return dict(zip(TABLE_NAMES, self))


TABLE_NAMES = RetailTables._fields
