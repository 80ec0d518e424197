"""Referential integrity checks between the facts and the customer and product dimensions."""

import logging
from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillbook.functions.nulls import sum_or_zero
from tillbook.operators.rows import union_by_name
from tillbook.retail import RetailTables
from tillbook.session import create_literal_df

log = logging.getLogger(__name__)

# Maps each relation name to (fact table, key column, dimension table).
FOREIGN_KEYS = {
    "purchases -> customers": ("purchases", "customer_id", "customers"),
    "purchases -> products": ("purchases", "product_id", "products"),
    "invoices -> products": ("invoices", "product_id", "products"),
}

OrphanPolicy = Literal["warn", "fail"]


class OrphanError(ValueError):
    """Raised when fact rows reference a customer or product missing from its dimension."""


def count_foreign_key_usage(tables: RetailTables, per: Sequence[str] = ()) -> DataFrame:
    """Count fact rows per relation and `id`, flagging IDs found in the dimension as `listed`.

    Facts and dimensions are unioned and aggregated by ID rather than joined, so each fact table is
    scanned once and skewed, duplicate or null keys cannot distort the result.
    """
    dfs = tables.named()
    key_dfs = []
    for table in dict.fromkeys(fact for fact, _, _ in FOREIGN_KEYS.values()):
        key_structs = [
            struct(lit(name).alias("relation"), col(key).alias("id"))
            for name, (fact, key, _) in FOREIGN_KEYS.items()
            if fact == table
        ]
        key_dfs.append(
            dfs[table].select(*per, inline(array(*key_structs)), lit(1).alias("use"))
        )
    for name, (_, key, dimension) in FOREIGN_KEYS.items():
        dim_df = dfs[dimension].filter(col(key).isNotNull())
        key_dfs.append(
            dim_df.select(*per, lit(name).alias("relation"), col(key).alias("id"))
        )
    return (
        union_by_name(key_dfs)
        .groupBy(*per, "relation", "id")
        .agg(count("use").alias("uses"), (count("*") > count("use")).alias("listed"))
    )


def check_references(tables: RetailTables) -> DataFrame:
    """Return orphan row and missing key counts for each of the three foreign key relations."""
    usage_df = count_foreign_key_usage(tables)
    relations_df = create_literal_df(
        usage_df.sparkSession, [(name,) for name in FOREIGN_KEYS], "relation string"
    )
    is_missing = ~col("listed")
    return (
        union_by_name([usage_df, relations_df])
        .groupBy("relation")
        .agg(
            sum_or_zero("uses").alias("checked_rows"),
            sum_or_zero(when(is_missing, col("uses"))).alias("orphan_rows"),
            count_if(is_missing).alias("missing_keys"),
        )
        .withColumn("passed", col("orphan_rows") == 0)
    )


def handle_orphans(results: Iterable[Row], on_orphans: OrphanPolicy = "fail") -> None:
    """Log warnings or raise `OrphanError` for failures in collected `check_references` results."""
    if on_orphans not in ("warn", "fail"):
        raise ValueError(f"on_orphans must be 'warn' or 'fail', not {on_orphans!r}")
    messages = sorted(
        f"{row.relation}: {row.orphan_rows} rows refer to {row.missing_keys} unlisted ids"
        for row in results
        if not row.passed
    )
    if messages and on_orphans == "fail":
        raise OrphanError("; ".join(messages))
    for message in messages:
        log.warning(message)
