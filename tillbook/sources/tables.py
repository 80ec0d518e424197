"""Schemas and readers for source tables, each a `<name>.parquet` file or directory in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.retail import RetailTables

_CUSTOMER_SCHEMA = "customer_id bigint, customer_type string"
_PRODUCT_SCHEMA = "product_id bigint, item string, category string, price decimal(18,4)"
_PURCHASE_SCHEMA = "invoice_id bigint, invoice_date date, customer_id bigint, product_id bigint, quantity bigint"
_INVOICE_ITEM_SCHEMA = (
    "invoice_id bigint, product_id bigint, quantity bigint, line_total decimal(18,4)"
)

# `row_no` is a row's position within its file or load, and `load_at` is the load timestamp.
SCHEMAS = {
    "raw_customers": f"row_no bigint, {_CUSTOMER_SCHEMA}",
    "raw_products": f"row_no bigint, {_PRODUCT_SCHEMA}",
    "raw_purchases": _PURCHASE_SCHEMA,
    "raw_invoice_items": _INVOICE_ITEM_SCHEMA,
    "customer_loads": f"row_no bigint, load_at timestamp_ntz, {_CUSTOMER_SCHEMA}",
    "product_loads": f"row_no bigint, load_at timestamp_ntz, {_PRODUCT_SCHEMA}",
    "purchase_loads": f"{_PURCHASE_SCHEMA}, load_at timestamp_ntz",
    "invoice_item_loads": f"{_INVOICE_ITEM_SCHEMA}, load_at timestamp_ntz",
    "outlet_purchases": _PURCHASE_SCHEMA,
    "csv_records": (
        "row_no bigint, run_date date, file_name string, header_text string, record_text string"
    ),
}

EXTRACT_TABLES = ("raw_customers", "raw_products", "raw_purchases", "raw_invoice_items")
FACT_LOAD_TABLES = ("purchase_loads", "invoice_item_loads")
LOAD_TABLES = ("customer_loads", "product_loads", *FACT_LOAD_TABLES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the full extract, typed but not cleaned."""
    return RetailTables(*(read_table(spark, data_dir, name) for name in EXTRACT_TABLES))


def read_loads(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the incremental warehouse loads for the same four sources as the full extract."""
    return RetailTables(*(read_table(spark, data_dir, name) for name in LOAD_TABLES))
