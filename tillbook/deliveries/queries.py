"""Reports on the archived deliveries in a data directory, and CSV exports of its cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning import tables as cleaning
from tillbook.cleaning.queries import clean_invoices, clean_products, clean_purchases
from tillbook.deliveries import archive, inference
from tillbook.deliveries.layouts import LAYOUTS
from tillbook.sources.csv_export import CsvExport, export_csv
from tillbook.sources.scratch import create_scratch_dir
from tillbook.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_records")


def _export(name: str, df: DataFrame, export_dir: str | None = None) -> CsvExport:
    spark = df.sparkSession
    return export_csv(
        spark, {name: df}, export_dir or create_scratch_dir(spark, "export")
    )


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's four files, flagging bad headers and missing, unreadable or empty files."""
    return archive.validate_deliveries(_read_archive(spark, data_dir))


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records that would fail a typed load, so the sender can fix them in one pass."""
    return archive.bad_records(_read_archive(spark, data_dir))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to expose schema drift between days."""
    column_types = inference.infer_types(
        _read_archive(spark, data_dir), per=["run_date", "file_name"]
    )
    return column_types.drop("skipped_records")


def csv_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed between consecutive valid product files."""
    return archive.product_changes(_read_archive(spark, data_dir))


def csv_extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed records from all valid customer files."""
    return archive.extract_valid_files(
        _read_archive(spark, data_dir), LAYOUTS["customers"]
    ).rows


def csv_extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed records from all valid product files."""
    return archive.extract_valid_files(
        _read_archive(spark, data_dir), LAYOUTS["products"]
    ).rows


def purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from all valid purchase files, with dates parsed."""
    return archive.extract_valid_files(
        _read_archive(spark, data_dir), LAYOUTS["purchases"]
    ).rows


def invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four required columns from all valid invoice files, without aggregating."""
    return archive.extract_valid_files(
        _read_archive(spark, data_dir), LAYOUTS["invoices"]
    ).rows


def csv_extract_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by run date and booking."""
    return cleaning.aggregate_purchases(
        purchase_records(spark, data_dir), per=["run_date"]
    )


def csv_extract_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the invoice lines of each run date and add their unit price."""
    lines = cleaning.aggregate_invoices(
        invoice_records(spark, data_dir), per=["run_date"]
    )
    return cleaning.with_unit_price(lines)


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product dimension, overwrite that export, and read the result back."""
    products = clean_products(spark, data_dir)
    first_export = _export("products", products)
    return _export("products", products, first_export.root).read("products")


def exported_invoices(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the invoice fact table as CSV with a header row and read it back."""
    return _export("invoices", clean_invoices(spark, data_dir), export_dir).read(
        "invoices"
    )


def purchases_under_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned purchases with the source system's column names, for export back to it."""
    layout = LAYOUTS["purchases"]
    headers = {field.name: field.header for field in layout.fields}
    return (
        clean_purchases(spark, data_dir)
        .select(layout.columns)
        .withColumnsRenamed(headers)
    )
