"""Queries that build cleaned tables and control totals from the extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning import audit, sales, tables
from tillbook.operators.rows import union_by_name
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import create_scratch_dir
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_table


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, keeping the last row for each customer."""
    return tables.deduplicate_customers(read_table(spark, data_dir, "raw_customers"))


def priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row for each product, including its list price."""
    return tables.deduplicate_products(read_table(spark, data_dir, "raw_products"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: the last row for each product, without the list price."""
    return priced_products(spark, data_dir).drop("price")


def rolled_up_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity by invoice, product, date and customer, without resolving booking conflicts."""
    return tables.aggregate_purchases(read_table(spark, data_dir, "raw_purchases"))


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase fact: one booking per line, by latest date, then highest customer ID."""
    return tables.deduplicate_purchases(read_table(spark, data_dir, "raw_purchases"))


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and date of each deduplicated purchase line, without quantities."""
    return tables.deduplicate_bookings(read_table(spark, data_dir, "raw_purchases"))


def rolled_up_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the invoiced quantity and amount for each line."""
    return tables.aggregate_invoices(read_table(spark, data_dir, "raw_invoice_items"))


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line with the unit price paid."""
    return tables.with_unit_price(rolled_up_invoices(spark, data_dir))


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice fact: aggregated lines with unit prices flagged against the list price."""
    return tables.flag_prices(
        unit_prices(spark, data_dir), priced_products(spark, data_dir)
    )


def _read_raw_facts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("raw_purchases", "raw_invoice_items")
    ]


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines present in both purchases and invoices, the input to most reports."""
    return sales.match_sales(*_read_raw_facts(spark, data_dir))


def fact_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchases with invoices, flagging unmatched lines and quantity mismatches."""
    return sales.reconcile(*_read_raw_facts(spark, data_dir))


def invoice_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, total quantity and total amount of the raw invoice table."""
    return audit.grand_totals(read_table(spark, data_dir, "raw_invoice_items"))


def cleaning_control_totals(
    spark: SparkSession, data_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Return kept and rejected totals per fact table, writing rejected rows to `rejects_dir`."""
    purchases, invoices = _read_raw_facts(spark, data_dir)
    rejects_store = TableStore(
        spark, rejects_dir or create_scratch_dir(spark, "rejects")
    )
    facts = [
        ("purchases", purchases, audit.get_rejected_purchases(purchases)),
        ("invoices", invoices, audit.get_rejected_invoices(invoices)),
    ]

    def audit_fact(fact: tuple[str, DataFrame, DataFrame]) -> DataFrame:
        name, raw, rejected = fact
        return audit.control_totals(name, raw, rejects_store.replace(name, rejected))

    totals = run_in_parallel(spark, audit_fact, facts)
    rejects_store.commit()
    return union_by_name(totals)
