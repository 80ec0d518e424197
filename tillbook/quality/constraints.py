"""Typed table definitions and their constraints.

Parquet does not enforce keys, lengths or ranges, so constraints are validated here before loading.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, explode, expr, lit, when

from tillbook.functions.money import unit_price_in_cents
from tillbook.functions.nulls import all_not_null
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_with_label
from tillbook.quality.duplicates import repeated_keys
from tillbook.retail import CUSTOMER_TYPES, PRICE_FLAGS, PRIMARY_KEYS, RetailTables


@dataclass(frozen=True)
class TypedTable:
    """A table's schema and constraints. As in SQL, a check that evaluates to null passes."""

    name: str
    source: str
    schema: str
    checks: Mapping[str, str]
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> tuple[str, ...]:
        return PRIMARY_KEYS[self.source]


_QUANTITY_RANGE_CHECK = "quantity BETWEEN -2147483648 AND 2147483647"

DIMENSIONS = (
    TypedTable(
        name="dim_customers",
        source="customers",
        schema="customer_id bigint, customer_type string",
        checks={"customer_type": f"customer_type IN {CUSTOMER_TYPES}"},
    ),
    TypedTable(
        name="dim_products",
        source="products",
        schema="product_id bigint, item string, category string",
        checks={
            "item_length": "length(item) <= 200",
            "category_length": "length(category) <= 100",
        },
    ),
)
FACTS = (
    TypedTable(
        name="src_purchases",
        source="purchases",
        schema=(
            "invoice_id bigint, product_id bigint, invoice_date date, customer_id bigint, "
            "quantity bigint"
        ),
        checks={"quantity_range": _QUANTITY_RANGE_CHECK},
        parents={"customer_reference": "customers", "product_reference": "products"},
    ),
    TypedTable(
        name="src_invoices",
        source="invoices",
        schema=(
            "invoice_id bigint, product_id bigint, quantity bigint, line_total decimal(10,2), "
            "price decimal(10,2), price_flag string"
        ),
        checks={
            "quantity_range": _QUANTITY_RANGE_CHECK,
            "line_total_range": "abs(line_total) < 100000000",
            "price_range": "abs(price) < 100000000",
            "price_flag": f"price_flag IN {PRICE_FLAGS}",
        },
        parents={"product_reference": "products"},
    ),
)
TYPED_TABLES = (*DIMENSIONS, *FACTS)


def round_to_cents(tables: RetailTables) -> RetailTables:
    """Round invoice line totals and exact unit prices to cents to match the typed schema."""
    rounded_columns = {
        "price": unit_price_in_cents(),
        "line_total": F.round("line_total", 2),
    }
    return tables._replace(invoices=tables.invoices.withColumns(rounded_columns))


def with_constraint_violations(
    table: TypedTable,
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    *,
    keys_are_unique: bool = False,
) -> DataFrame:
    """Add a `broken_rules` column listing the constraints each row violates.

    The duplicate key check costs two shuffles. Set `keys_are_unique` to skip it for cleaned data.
    """
    conditions = {"null_key": ~all_not_null(table.key)}
    conditions |= {rule: ~expr(check) for rule, check in table.checks.items()}
    joined_df = df
    if not keys_are_unique:
        joined_df = join_dimension(joined_df, repeated_keys(df, table.key), table.key)
        conditions["duplicate_key"] = col("copies").isNotNull()
    for rule, parent in table.parents.items():
        (key,) = PRIMARY_KEYS[parent]
        parent_keys_df = (
            dimensions[parent].select(key).distinct().withColumn(rule, lit(True))
        )
        joined_df = join_dimension(joined_df, parent_keys_df, key)
        conditions[rule] = col(key).isNotNull() & col(rule).isNull()
    rule_names = array(
        *(when(violated, rule).otherwise("") for rule, violated in conditions.items())
    )
    return joined_df.select(
        *df.columns, array_remove(rule_names, "").alias("broken_rules")
    )


def violations(
    clean_tables: RetailTables, *, keys_are_unique: bool = False
) -> DataFrame:
    """Return one row per constraint violation, with the offending row's primary key."""
    tables = round_to_cents(clean_tables).named()
    violations_by_table = {
        table.name: with_constraint_violations(
            table, tables[table.source], tables, keys_are_unique=keys_are_unique
        ).select(explode("broken_rules").alias("rule_name"), *table.key)
        for table in TYPED_TABLES
    }
    return union_with_label("table_name", violations_by_table)
