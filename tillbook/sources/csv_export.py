"""CSV exports with headers, published to stable paths for downstream systems.

`<export>/<table>/` contains only the table's current part files, so any CSV reader can consume it.
All new tables are fully staged under `_drafts` before any is moved into place. Previous versions
are archived under `_history` and never deleted; cleanup is left to the owner's retention policy.
"""

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.session import run_in_parallel
from tillbook.sources import files
from tillbook.sources.store import WRITE_OPTIONS, get_read_options

_MANIFEST_FILE = "_export.json"


class CsvExport:
    """Read access to the currently published tables in an export directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder_of(name)}/{_MANIFEST_FILE}")

    def folder_of(self, name: str) -> str:
        return f"{self.root}/{name}"

    def label(self, name: str) -> dict:
        """Read a table's manifest, which holds its `schema`, `export` ID and `notes`."""
        return json.loads(
            files.read_text(self.spark, f"{self.folder_of(name)}/{_MANIFEST_FILE}")
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with the given schema, defaulting to the schema in its manifest."""
        read_schema = StructType.fromDDL(schema or self.label(name)["schema"])
        reader = self.spark.read.options(**get_read_options("csv", read_schema))
        return reader.csv(self.folder_of(name), read_schema)


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str, **notes
) -> CsvExport:
    """Publish the tables, replacing previous versions, and return a `CsvExport` to read them.

    Each table is written as a directory of UTF-8 part files, each with a header. Strings round-trip
    unchanged, except that empty strings are read back as null. If a write or move fails, the
    previous export stays in place. Raises `FileExistsError` if a target directory exists but is
    not a previous export.
    """
    export = CsvExport(spark, export_dir)
    for name in tables:
        if files.exists(spark, export.folder_of(name)) and name not in export:
            raise FileExistsError(f"{export.folder_of(name)} is not an earlier export")
    export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"

    def stage_table(name: str) -> list[tuple[str, str]]:
        staging_dir = f"{export.root}/_drafts/{export_id}-{name}"
        target_dir = export.folder_of(name)
        tables[name].write.save(staging_dir, "csv", **WRITE_OPTIONS["csv"])
        schema = tables[name].schema.toNullable().toDDL()
        manifest = json.dumps({"schema": schema, "export": export_id, "notes": notes})
        files.create_text(spark, f"{staging_dir}/{_MANIFEST_FILE}", manifest)
        archive_moves = (
            [(target_dir, f"{export.root}/_history/{export_id}/{name}")]
            if name in export
            else []
        )
        return [*archive_moves, (staging_dir, target_dir)]

    files.move_all(
        spark,
        [
            move
            for moves in run_in_parallel(spark, stage_table, tables)
            for move in moves
        ],
    )
    return export
