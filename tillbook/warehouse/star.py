"""Star schema with a line-item fact table and customer, product and calendar dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    month,
    quarter,
    struct,
    weekday,
    when,
    year,
    zeroifnull,
)

from tillbook.cleaning.sales import outer_join_facts
from tillbook.cleaning.tables import (
    flag_prices,
    deduplicate_customers,
    deduplicate_products,
)
from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import TOTAL_TYPE, sum_money
from tillbook.functions.nulls import sum_or_zero
from tillbook.operators.joins import join_dimension
from tillbook.operators.shares import spread
from tillbook.retail import BOOKED_LINE_KEY, BOOKING_COLUMNS, LINE_KEY, RetailTables
from tillbook.session import together
from tillbook.sources.catalog import register_tables
from tillbook.sources.store import TableStore

FACT_TABLE = "fact_lines"
CALENDAR_TABLE = "dim_calendar"
STAR_TABLES = (FACT_TABLE, "dim_customers", "dim_products", CALENDAR_TABLE)


def build_calendar_dimension(df: DataFrame) -> DataFrame:
    """Return calendar attributes for each distinct non-null `invoice_date`. Monday is weekday 1."""
    invoice_date = col("invoice_date")
    dates = df.select(invoice_date).filter(invoice_date.isNotNull()).distinct()
    return dates.select(
        invoice_date,
        year(invoice_date).alias("year"),
        quarter(invoice_date).alias("quarter"),
        month(invoice_date).alias("month"),
        (weekday(invoice_date) + 1).alias("weekday"),
    )


def build_star_schema(
    spark: SparkSession, raw: RetailTables, mart_dir: str, database: str
) -> TableStore:
    """Rebuild the star schema in `database` from a full extract, partitioning the facts by year."""
    store = TableStore(spark, mart_dir)
    customers = deduplicate_customers(raw.customers).filter(
        col("customer_id").isNotNull()
    )
    products = deduplicate_products(raw.products).filter(col("product_id").isNotNull())
    fact = flag_prices(
        outer_join_facts(raw.purchases, raw.invoices), products
    ).withColumns(
        {
            "price_flag": when(col("line_total").isNotNull(), col("price_flag")),
            "year": year("invoice_date"),
        }
    )
    together(
        spark,
        lambda: store.replace(FACT_TABLE, fact, partition_by="year"),
        lambda: store.replace("dim_customers", customers),
        lambda: store.replace("dim_products", products),
        lambda: store.replace(CALENDAR_TABLE, build_calendar_dimension(raw.purchases)),
    )
    store.commit()
    register_tables(store, database, STAR_TABLES)
    return store


def _read_star_tables(spark: SparkSession, database: str) -> list[DataFrame]:
    return [spark.table(f"{database}.{name}") for name in STAR_TABLES]


def read_denormalized_star(spark: SparkSession, database: str) -> DataFrame:
    """Join the `build_star_schema` facts to their dimensions. Filters on `year` prune partitions."""
    fact, customers, products, calendar = _read_star_tables(spark, database)
    enriched_df = join_dimension(
        join_dimension(fact, customers, "customer_id"), products, "product_id"
    )
    return join_dimension(
        enriched_df, calendar.select("invoice_date", "month"), "invoice_date"
    ).select(
        *LINE_KEY,
        *("invoice_date", "year", "month"),
        *("customer_id", "customer_type", "item", "category"),
        *("quantity", "line_total", "price_flag"),
    )


def read_warehouse_lines(spark: SparkSession, database: str) -> DataFrame:
    """Read every warehouse fact line with its current customer type and product category."""
    return _join_dimensions(*_read_star_tables(spark, database)[:3])


def read_lines_snapshot(store: TableStore) -> DataFrame:
    """Return the `read_warehouse_lines` result as of one commit, unaffected by later commits."""
    return _join_dimensions(*map(store.read, STAR_TABLES[:3]))


def _join_dimensions(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    return join_dimension(
        join_dimension(fact, customers, "customer_id"), products, "product_id"
    ).select(
        *BOOKED_LINE_KEY,
        *("customer_type", "category"),
        *(col("invoice_quantity").alias("quantity"), "line_total"),
    )


def build_monthly_summary(spark: SparkSession, database: str) -> DataFrame:
    """Aggregate warehouse fact lines by month, current category and current customer type."""
    group_cols = (
        truncate_to_month("invoice_date").alias("sale_month"),
        "category",
        "customer_type",
    )
    return (
        read_warehouse_lines(spark, database)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("fact_rows"),
            sum_or_zero("quantity").alias("quantity"),
            sum_money("line_total").alias("revenue"),
        )
    )


def get_changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `read_lines_snapshot` results; return removed or changed lines with their new values."""
    values = struct(
        *BOOKING_COLUMNS, "quantity", "line_total", "customer_type", "category"
    )
    old, new = col("old"), col("new")
    before = spread(before, *LINE_KEY)
    joined_df = before.select(*LINE_KEY, values.alias("old")).join(
        after.select(*LINE_KEY, values.alias("new")), list(LINE_KEY), "left"
    )
    revenue_change = zeroifnull(new.line_total) - zeroifnull(old.line_total)
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *LINE_KEY,
        when(new.isNull(), "removed").otherwise("changed").alias("change_kind"),
        "new.*",
        revenue_change.cast(TOTAL_TYPE).alias("revenue_change"),
    )
