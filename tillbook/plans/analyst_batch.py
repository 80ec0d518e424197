"""Analyst batch job: clean and export four tables and run six analyses. Checks only warn."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillbook.analytics import customers, products, retention, revenue
from tillbook.cleaning.sales import match_sales
from tillbook.cleaning.tables import deduplicate, flag_anomalies, roll_up
from tillbook.deliveries.extract import read_delivery
from tillbook.functions.csv_fields import ISO_DATE
from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.operators.rows import union_by_name, union_with_label
from tillbook.operators.shares import share_count
from tillbook.plans.stages import log_report, report_prices
from tillbook.quality.duplicates import summarize_duplicates
from tillbook.quality.profile import null_counts, row_counts
from tillbook.quality.references import handle_orphans, check_references
from tillbook.retail import LINE_KEY, TABLE_NAMES, RetailTables
from tillbook.session import run_in_parallel, together
from tillbook.sources.csv_export import export_csv
from tillbook.sources.scratch import (
    materialize,
    materialize_in_buckets,
    temporary_copies,
)
from tillbook.sources.store import TableStore

log = logging.getLogger(__name__)

# An invoice with more rows than this is split across tasks.
BULK_INVOICE_ROWS = 500_000

# An analysis takes the clean tables and the matched sales, which are computed once and shared.
Analysis = Callable[[RetailTables, DataFrame], DataFrame]

ANALYSES: dict[str, Analysis] = {
    "top_customers_by_avg_check": lambda clean, sales: (
        customers.top_customers_by_avg_order_value(sales, clean.customers)
    ),
    "top_buyers_in_month": lambda clean, sales: (
        customers.top_buyers_in_month(clean.purchases, clean.customers)
    ),
    "month_share_of_year": lambda clean, sales: (
        revenue.month_share_of_year(sales).orderBy("year", "month")
    ),
    "cumulative_new_customers": lambda clean, sales: (
        retention.cumulative_new_customers(clean.purchases, clean.customers).orderBy(
            "customer_type", "first_purchase_month"
        )
    ),
    "year_over_year_by_month": lambda clean, sales: (
        revenue.year_over_year_by_month(
            revenue.filter_by_category(sales, clean.products)
        ).orderBy("month")
    ),
    "top_decile_products": lambda clean, sales: products.get_top_percentile_products(
        sales, clean.products
    ),
}

# The column summed as each output's control total, so consumers can verify completeness.
CONTROL_COLUMNS = {
    "clean_purchases": "quantity",
    "clean_invoices": "line_total",
    "top_customers_by_avg_check": "avg_check",
    "top_buyers_in_month": "quantity",
    "month_share_of_year": "line_total",
    "cumulative_new_customers": "new_customers",
    "year_over_year_by_month": "target_total",
    "top_decile_products": "line_total",
}


@dataclass
class BatchResult:
    """Exports and analysis results read back from storage, quality reports and analysis errors."""

    outputs: dict[str, DataFrame]
    findings: dict[str, DataFrame]
    failures: dict[str, Exception] = field(default_factory=dict)

    def control_totals(self) -> DataFrame:
        """Return the row count and control total of each output."""

        def compute_totals(name: str) -> DataFrame:
            total = (
                sum_or_zero(CONTROL_COLUMNS[name])
                if name in CONTROL_COLUMNS
                else lit(None)
            )
            return self.outputs[name].agg(
                count("*").alias("row_count"), total.cast("double").alias("total")
            )

        return union_with_label(
            "output_name", {name: compute_totals(name) for name in self.outputs}
        )


@temporary_copies()
def run_analyst_batch(
    spark: SparkSession,
    sources: RetailTables | str,
    export_dir: str,
    analyses: Mapping[str, Analysis] = ANALYSES,
    date_format: str = ISO_DATE,
) -> BatchResult:
    """Clean four raw tables, or the four CSV files in a directory, and generate reports.

    The clean tables overwrite `<export_dir>/tables`; analysis results and quality reports overwrite
    `<export_dir>/reports`. An unreadable source aborts the batch. Quality issues only log warnings,
    and a failed analysis is recorded without stopping the others.
    """
    raw = (
        read_delivery(spark, sources, date_format)
        if isinstance(sources, str)
        else sources
    )
    rolled_up = roll_up(_bucket_fact_tables(spark, raw))
    unique = deduplicate(rolled_up)
    clean, quality_reports = _clean_and_validate(spark, raw, rolled_up, unique)
    export, sales = together(
        spark,
        lambda: export_csv(spark, clean.named(), f"{export_dir}/tables"),
        lambda: materialize(match_sales(unique.purchases, unique.invoices)),
    )

    report_store = TableStore(spark, f"{export_dir}/reports")
    report_store.tables.clear()
    result = BatchResult(
        {f"clean_{name}": export.read(name) for name in TABLE_NAMES}, {}
    )

    def write_report(name: str) -> None:
        if name in quality_reports:
            result.findings[name] = report_store.replace(
                name, quality_reports[name], file_format="csv"
            )
            return
        try:
            analysis_df = analyses[name](clean, sales)
            result.outputs[name] = report_store.replace(
                name, analysis_df, file_format="csv"
            )
        except Exception as error:
            log.exception("analysis %s failed", name)
            result.failures[name] = error

    run_in_parallel(spark, write_report, [*analyses, *quality_reports])
    report_store.commit(failed=sorted(result.failures))
    _log_findings(result.findings)
    return result


def _bucket_fact_tables(spark: SparkSession, raw: RetailTables) -> RetailTables:
    """Bucket both fact tables identically so that line-level steps avoid another shuffle.

    Bucket by invoice unless one is too large: an invoice's rows are similar and compress well.
    """
    facts = [raw.purchases, raw.invoices]
    invoice_ids = union_by_name(fact_df.select("invoice_id") for fact_df in facts)
    bulk_invoices = (
        invoice_ids.dropna()
        .groupBy("invoice_id")
        .count()
        .filter(col("count") > BULK_INVOICE_ROWS)
    )
    bucket_keys = ["invoice_id"] if bulk_invoices.isEmpty() else LINE_KEY
    num_buckets = share_count(invoice_ids) or 1

    def write_bucketed(fact_df: DataFrame) -> DataFrame:
        # The roll-up excludes rows with a null line key, and they would skew a few buckets.
        return materialize_in_buckets(
            fact_df.filter(all_not_null(LINE_KEY)), bucket_keys, num_buckets
        )

    purchases, invoices = run_in_parallel(spark, write_bucketed, facts)
    return raw._replace(purchases=purchases, invoices=invoices)


def _clean_and_validate(
    spark: SparkSession,
    raw: RetailTables,
    rolled_up: RetailTables,
    unique: RetailTables,
) -> tuple[RetailTables, dict[str, DataFrame]]:
    """Return the clean tables and quality reports, materializing tables that require a shuffle."""
    customers_df, products_df = run_in_parallel(
        spark, materialize, [unique.customers, unique.products]
    )
    unique = unique._replace(customers=customers_df, products=products_df)
    clean = flag_anomalies(unique)
    invoices = materialize(clean.invoices)
    clean = clean._replace(invoices=invoices)

    # Rolled-up invoices equal the clean invoices minus the flag, and cannot have duplicate keys.
    other_tables = {
        name: df for name, df in rolled_up.named().items() if name != "invoices"
    }
    return clean, {
        "row_counts": row_counts(raw.named()),
        "null_counts": null_counts({**other_tables, "invoices": invoices}),
        "duplicate_keys": summarize_duplicates(other_tables),
        "price_extremes": report_prices(unique, clean),
        "references": check_references(clean),
    }


def _log_findings(findings: Mapping[str, DataFrame]) -> None:
    for row in findings["row_counts"].filter("is_empty").collect():
        log.warning("%s is empty", row.table_name)
    handle_orphans(findings["references"].collect(), "warn")
    for name, report in findings.items():
        log_report(name, report)
