"""Standard data quality reports for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.cleaning import tables as cleaning
from tillbook.cleaning.queries import (
    clean_customers,
    clean_products,
    priced_products,
    rolled_up_invoices,
)
from tillbook.functions.money import price_flag
from tillbook.operators.rows import union_with_label
from tillbook.quality import (
    constraints,
    duplicates,
    loads,
    prices,
    profile,
    references,
    suite,
)
from tillbook.retail import LINE_KEY, PRIMARY_KEYS, RetailTables
from tillbook.session import create_literal_df
from tillbook.sources.tables import EXTRACT_TABLES, read_extract, read_table


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table and flag empty tables."""
    return profile.row_counts(read_extract(spark, data_dir).named())


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns containing nulls, before and after the facts are aggregated."""
    raw = read_extract(spark, data_dir)
    # Aggregation drops incomplete keys and sums nulls as 0, so only the unit price can be null.
    rolled_up = {
        "customers": raw.customers,
        "products": raw.products,
        "invoices": cleaning.roll_up(raw).invoices.select("price"),
    }
    stages = {
        "raw": profile.null_counts(raw.named()),
        "rolled_up": profile.null_counts(rolled_up),
    }
    return union_with_label("stage", stages)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    rolled_up = cleaning.roll_up(read_extract(spark, data_dir)).named()
    duplicates_by_table = {
        name: duplicates.count_duplicate_key_variants(
            rolled_up[name].drop("row_no"), PRIMARY_KEYS[name]
        )
        for name in ("customers", "products")
    }
    conflicts_df = duplicates.repeated_keys(rolled_up["purchases"], LINE_KEY)
    duplicates_by_table["purchases"] = conflicts_df.withColumn(
        "variants", col("copies")
    )
    return union_with_label("table_name", duplicates_by_table).select(
        "table_name", "customer_id", "product_id", "invoice_id", "copies", "variants"
    )


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aggregated purchases that share a line key, flagging the one deduplication keeps."""
    return duplicates.find_duplicate_bookings(
        read_table(spark, data_dir, "raw_purchases")
    )


def dq_invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices with more than one distinct date or customer."""
    return duplicates.find_invoice_conflicts(
        read_table(spark, data_dir, "raw_purchases")
    )


def dq_item_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose name is shared by multiple product IDs."""
    return duplicates.find_duplicate_product_names(clean_products(spark, data_dir))


def dq_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report less frequent case or whitespace variants of customer types and categories."""
    loaders = {"customer_type": clean_customers, "category": clean_products}
    variants_by_column = {
        column: duplicates.find_label_variants(load_dimension(spark, data_dir), column)
        for column, load_dimension in loaders.items()
    }
    return union_with_label("column_name", variants_by_column)


def dq_price_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the paid price, list price and validity flag for every invoice line."""
    lines = cleaning.with_unit_price(rolled_up_invoices(spark, data_dir))
    return cleaning.with_list_price(lines, priced_products(spark, data_dir)).select(
        *LINE_KEY, "price", "list_price", price_flag("list_price").alias("price_flag")
    )


def dq_price_extremes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Report the `k` lowest and `k` highest invalid invoice prices with their list prices."""
    lines = rolled_up_invoices(spark, data_dir)
    return prices.price_extremes(lines, priced_products(spark, data_dir), k)


def dq_price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Report invoice lines priced far from their product's median price."""
    return prices.find_price_outliers(rolled_up_invoices(spark, data_dir), factor)


def _read_with_deduplicated_facts(spark: SparkSession, data_dir: str) -> RetailTables:
    raw = read_extract(spark, data_dir)
    return raw._replace(
        purchases=cleaning.deduplicate_bookings(raw.purchases),
        invoices=cleaning.aggregate_invoices(raw.invoices),
    )


def dq_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing customer and product IDs with orphan row counts, for upstream backfill."""
    usage_df = references.count_foreign_key_usage(
        _read_with_deduplicated_facts(spark, data_dir)
    )
    return (
        usage_df.filter("NOT listed")
        .drop("listed")
        .toDF("relation", "missing_id", "orphan_rows")
    )


def dq_referential(
    spark: SparkSession, data_dir: str, on_orphans: references.OrphanPolicy = "warn"
) -> DataFrame:
    """Check referential integrity of the clean facts, warning or failing per `on_orphans`."""
    report_df = references.check_references(
        _read_with_deduplicated_facts(spark, data_dir)
    )
    results = report_df.collect()
    references.handle_orphans(results, on_orphans)
    return create_literal_df(spark, results, report_df.schema.toDDL())


def dq_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one row per typed table constraint violation in the clean data."""
    clean_tables = cleaning.clean(read_extract(spark, data_dir))
    return constraints.violations(clean_tables, keys_are_unique=True)


def dq_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard data tests on the four raw tables and count violations per test."""
    tables = dict(zip(EXTRACT_TABLES, read_extract(spark, data_dir)))
    return suite.run_tests(tables, suite.build_extract_tests())


def dq_load_monitor(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report volume, null keys, late rows, resent rows and a rerun flag for each purchase load."""
    return loads.monitor_loads(read_table(spark, data_dir, "purchase_loads"), **options)


def dq_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of purchase lines by arrival delay in days."""
    return loads.compute_arrival_delays(read_table(spark, data_dir, "purchase_loads"))
