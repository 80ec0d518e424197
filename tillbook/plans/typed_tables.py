"""SQL job that loads four constrained tables into the catalog and builds reports from them."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_format, lit, size
from pyspark.sql.types import StructType

from tillbook.analytics.customers import under_spend
from tillbook.analytics.products import pareto
from tillbook.analytics.retention import cohort_retention
from tillbook.operators.rows import union_by_name, union_with_label
from tillbook.quality import constraints
from tillbook.quality.constraints import DIMENSIONS, FACTS, TYPED_TABLES, TypedTable
from tillbook.retail import LINE_KEY, RetailTables
from tillbook.session import run_in_parallel
from tillbook.sources.catalog import register_tables
from tillbook.sources.scratch import materialize, temporary_copies
from tillbook.sources.store import TableStore


@temporary_copies()
def load_typed_tables(
    spark: SparkSession,
    clean: RetailTables,
    table_dir: str,
    database: str,
    *,
    keys_are_unique: bool = False,
) -> TableStore:
    """Overwrite the four typed tables in `database` with the clean rows that pass validation.

    Dimensions load first, so facts referencing a rejected customer or product are also rejected.
    Rejected rows are written to `<table>_refused` along with the constraints they violate.
    """
    store = TableStore(spark, table_dir)
    source_tables = constraints.round_to_cents(clean).named()
    loaded_tables: dict[str, DataFrame] = {}

    def load_table(table: TypedTable) -> None:
        checked_df = materialize(
            constraints.with_constraint_violations(
                table,
                source_tables[table.source],
                loaded_tables,
                keys_are_unique=keys_are_unique,
            )
        )
        is_valid = size("broken_rules") == 0
        typed_df = checked_df.filter(is_valid).to(StructType.fromDDL(table.schema))
        loaded_tables[table.source] = store.replace(table.name, typed_df)
        store.replace(f"{table.name}_refused", checked_df.filter(~is_valid))

    for table_group in (DIMENSIONS, FACTS):
        run_in_parallel(spark, load_table, table_group)
    store.commit()
    register_tables(store, database, store.tables)
    return store


def summarize_load(spark: SparkSession, database: str) -> DataFrame:
    """Return loaded and rejected row counts per typed table, with totals for the loaded rows."""
    sum_types = {
        "quantity": "bigint",
        "line_total": "decimal(38,2)",
        "price": "decimal(38,2)",
    }

    def summarize(name: str) -> DataFrame:
        loaded_df = spark.table(f"{database}.{name}").withColumn("loaded", lit(True))
        rejected_df = spark.table(f"{database}.{name}_refused").select(
            lit(False).alias("loaded")
        )
        return union_by_name([loaded_df, rejected_df]).agg(
            count_if("loaded").alias("loaded_rows"),
            count_if(~col("loaded")).alias("refused_rows"),
            *(
                F.sum(column).cast(data_type).alias(f"sum_{column}")
                for column, data_type in sum_types.items()
                if column in loaded_df.columns
            ),
        )

    return union_with_label(
        "table_name", {table.name: summarize(table.name) for table in TYPED_TABLES}
    )


def build_standard_reports(
    spark: SparkSession,
    database: str,
    cohort: date = date(2014, 12, 1),
    threshold: Decimal | float = 20_000,
    share: Decimal | float = 0.7,
) -> DataFrame:
    """Report cohort retention, customers spending under `threshold` and Pareto products for `share`.

    `subject` holds the month, customer ID or product ID, depending on the row's `report`.
    """
    customers, products, purchases, invoices = (
        spark.table(f"{database}.{table.name}") for table in TYPED_TABLES
    )
    sales = materialize(
        invoices.filter(col("price").isNotNull())
        .join(purchases.drop("quantity"), list(LINE_KEY))
        .select("customer_id", "product_id", "quantity", "price")
    )
    month = date_format("invoice_month", "yyyy-MM").alias("subject")
    customer = col("customer_id").cast("string").alias("subject")
    product = col("product_id").cast("string").alias("subject")
    retention = cohort_retention(purchases, cohort)
    return union_with_label(
        "report",
        {
            "retention": retention.select(month, "active_customers", "retention"),
            "under_spend": under_spend(sales, customers, threshold).select(customer),
            "pareto": pareto(sales, products, share).select(product),
        },
    )


SPEND_BY_TYPE_SQL = """
WITH sales AS (
    SELECT customer_id, i.price * i.quantity AS amount
    FROM IDENTIFIER(:database || '.src_invoices') i
    JOIN IDENTIFIER(:database || '.src_purchases') p USING (invoice_id, product_id)
),
buyers AS (
    SELECT customer_id, sum(amount) AS spend FROM sales GROUP BY customer_id
)
SELECT customer_type,
       count(*) AS customer_count,
       count(spend) AS buyer_count,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(38, 2)) AS spend
FROM IDENTIFIER(:database || '.dim_customers') LEFT JOIN buyers USING (customer_id)
GROUP BY customer_type
"""


def spend_by_type(spark: SparkSession, database: str) -> DataFrame:
    """Query the typed tables with Spark SQL for customers, buyers and spend per customer type."""
    return spark.sql(SPEND_BY_TYPE_SQL, args={"database": database})
