"""Catalog registration for stored tables, so they can be queried by name in SQL."""

from collections.abc import Iterable
from posixpath import basename
from uuid import uuid4

from tillbook.sources.store import NULL_PARTITION, TableStore


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def generate_temp_database_name() -> str:
    """Generate a unique name for a temporary database."""
    return f"tillbook_trial_{uuid4().hex[:12]}"


def register_tables(
    store: TableStore, database: str, table_names: Iterable[str]
) -> None:
    """Register external catalog tables that point to the store's current data.

    Intended for tables overwritten in full or by partition. Raises `ValueError` if a managed table
    has the same name, because recreating it would delete its data.
    """
    spark = store.spark
    location = _quote_literal(f"{store.root}/_database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )
    for name in table_names:
        qualified_name = _quote_identifier(database, name)
        if spark.catalog.tableExists(qualified_name):
            if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            spark.sql(f"DROP TABLE {qualified_name}")
        for statement in _generate_table_ddl(store, name, qualified_name):
            spark.sql(statement)


def _generate_table_ddl(
    store: TableStore, name: str, qualified_name: str
) -> Iterable[str]:
    metadata = store.tables[name]
    create_sql = f"CREATE TABLE {qualified_name} ({store.read(name).schema.toDDL()}) USING parquet"
    if metadata.partition_by is None:
        yield f"{create_sql} LOCATION {_quote_literal(store.folder_of(name))}"
        return

    column = _quote_identifier(metadata.partition_by)
    yield f"{create_sql} PARTITIONED BY ({column}) LOCATION {_quote_literal(f'{store.root}/_database/{name}')}"
    partition_specs = []
    for path in metadata.paths:
        value = basename(path).partition("=")[2]
        literal = "NULL" if value == NULL_PARTITION else _quote_literal(value)
        location = _quote_literal(f"{store.root}/{path}")
        partition_specs.append(f"PARTITION ({column} = {literal}) LOCATION {location}")
    if partition_specs:
        yield f"ALTER TABLE {qualified_name} ADD {' '.join(partition_specs)}"
