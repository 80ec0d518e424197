"""Declarative data tests: define expectations and get a violation count for each.

    tests = [*build_extract_tests(), custom("raw_purchases", "quantity", fails_when="quantity = 0")]
    run_tests(tables, tests).show()

Null values fail only the `not_null` test.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from tillbook.functions.nulls import all_not_null, sum_or_zero
from tillbook.operators.rows import union_by_name
from tillbook.quality.duplicates import repeated_keys
from tillbook.retail import CUSTOMER_TYPES

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str
    kind: str

    def result(self, violations: Column) -> Column:
        return struct(
            lit(self.table).alias("table_name"),
            lit(self.column).alias("column_name"),
            lit(self.kind).alias("test_kind"),
            violations.alias("violations"),
        )


@dataclass(frozen=True)
class RowTest(DataTest):
    """A row-level test. All row-level tests for a table run in a single scan."""

    fails_when: Column


@dataclass(frozen=True)
class TableTest(DataTest):
    """A table-level test. `find` returns the failing keys with their row counts in `copies`."""

    find: Callable[[Tables], DataFrame]


def not_null(table: str, column: str) -> DataTest:
    return RowTest(table, column, "not_null", col(column).isNull())


def accepted_values(table: str, column: str, values: Sequence) -> DataTest:
    return RowTest(table, column, "accepted_values", ~col(column).isin(*values))


def custom(table: str, column: str, fails_when: Column | str) -> DataTest:
    condition = expr(fails_when) if isinstance(fails_when, str) else fails_when
    return RowTest(table, column, "custom", condition)


def unique(table: str, *columns: str) -> DataTest:
    """Build a uniqueness test that counts every row with a duplicated key as a violation."""

    def find_duplicates(tables: Tables) -> DataFrame:
        return repeated_keys(tables[table].filter(all_not_null(columns)), columns)

    return TableTest(table, ", ".join(columns), "unique", find_duplicates)


def relationship(table: str, column: str, parent: str) -> DataTest:
    """Build a foreign key test requiring each value to exist in the same column of `parent`."""

    def find_orphans(tables: Tables) -> DataFrame:
        key_counts_df = tables[table].groupBy(column).agg(count(column).alias("copies"))
        return key_counts_df.join(
            tables[parent].select(column).distinct(), column, "left_anti"
        )

    return TableTest(table, column, "relationship", find_orphans)


def run_tests(tables: Tables, tests: Iterable[DataTest]) -> DataFrame:
    """Return one row per test with its `violations` count and a `passed` flag."""
    row_results: dict[str, list[Column]] = {}
    scans = []
    for test in tests:
        if isinstance(test, RowTest):
            row_results.setdefault(test.table, []).append(
                test.result(count_if(test.fails_when))
            )
        else:
            scans.append((test.find(tables), [test.result(sum_or_zero("copies"))]))
    scans += [(tables[name], results) for name, results in row_results.items()]
    results_df = union_by_name(
        df.agg(array(*results).alias("results")) for df, results in scans
    )
    return results_df.select(inline("results")).withColumn(
        "passed", col("violations") == 0
    )


def build_extract_tests() -> list[DataTest]:
    """Build the standard data tests for the four raw tables."""
    return [
        not_null("raw_customers", "customer_id"),
        unique("raw_customers", "customer_id"),
        accepted_values("raw_customers", "customer_type", CUSTOMER_TYPES),
        not_null("raw_products", "product_id"),
        unique("raw_products", "product_id"),
        custom("raw_products", "price", fails_when="price <= 0"),
        not_null("raw_purchases", "invoice_id"),
        not_null("raw_purchases", "product_id"),
        not_null("raw_purchases", "customer_id"),
        not_null("raw_purchases", "invoice_date"),
        relationship("raw_purchases", "customer_id", "raw_customers"),
        relationship("raw_purchases", "product_id", "raw_products"),
        not_null("raw_invoice_items", "invoice_id"),
        not_null("raw_invoice_items", "product_id"),
        relationship("raw_invoice_items", "product_id", "raw_products"),
        custom(
            "raw_invoice_items", "line_total", "sign(line_total) * sign(quantity) < 0"
        ),
    ]
