"""A table store with atomic multi-table commits.

Overwriting a directory in place loses the old table if the job fails midway. Instead, every write
goes to a new directory, `<root>/<table>/<write>/`, and a versioned JSON manifest in
`<root>/_commits/` lists each table's paths. Readers use the latest version. Uncommitted writes are
invisible, and nothing is ever deleted: `unused_paths` lists what a retention policy may expire.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tillbook.operators.rows import union_by_name
from tillbook.sources import files

# UTF-8 with a header row and quotes escaped by doubling; null and "" are both written as an empty field.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
WRITE_OPTIONS = {"parquet": {}, "csv": {**_CSV_OPTIONS, "emptyValue": ""}}

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_read_options(file_format: str, schema: StructType) -> dict[str, str]:
    """Return the reader options for files written with `WRITE_OPTIONS`."""
    if file_format != "csv":
        return {}
    # Only string columns can contain line breaks; without them, files remain splittable.
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return {
        **_CSV_OPTIONS,
        "multiLine": str(has_string_columns),
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and root-relative paths: write directories or their partitions."""

    schema: dict
    paths: list[str]
    file_format: str = "parquet"
    partition_by: str | None = None


class TableStore:
    """The latest committed snapshot under `root`, plus this instance's uncommitted writes.

    `notes` is metadata committed with the tables; jobs use it to track progress. Only one writer
    is supported at a time: committing on top of a stale version raises FileExistsError.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = 0
        self.notes: dict = {}
        self.tables: dict[str, StoredTable] = {}
        if commits := files.list_names(spark, f"{self.root}/_commits"):
            commit = json.loads(
                files.read_text(spark, f"{self.root}/_commits/{commits[-1]}")
            )
            self.version = commit["version"]
            self.notes = commit["notes"]
            self.tables = {
                name: StoredTable(**table) for name, table in commit["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given paths."""
        table = self.tables[name]
        paths = [
            f"{self.root}/{path}"
            for path in sorted(table.paths if paths is None else paths)
        ]
        schema = StructType.fromJson(table.schema)

        def load(input_paths: Iterable[str], **options: str) -> DataFrame:
            options.update(get_read_options(table.file_format, schema))
            return self.spark.read.load(
                list(input_paths), table.file_format, schema, **options
            )

        if not paths:
            return load([]).limit(0)
        if table.partition_by is None:
            return load(paths)
        dfs = (
            load(input_paths, basePath=base_path)
            for base_path, input_paths in groupby(paths, dirname)
        )
        return union_by_name(dfs).select(schema.names)

    def folder_of(self, name: str) -> str:
        """Return the directory of an unpartitioned, single-write table, for external readers."""
        (write_dir,) = self.tables[name].paths
        return f"{self.root}/{write_dir}"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them read back from storage."""
        self.tables[name] = self._write(name, rows, file_format, partition_by)
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` without rewriting existing data and return them read back from storage."""
        return self._extend(name, rows, self.tables[name].paths if name in self else [])

    def replace_folders(
        self, name: str, rows: DataFrame, column: str, replaced_paths: Collection[str]
    ) -> None:
        """Replace the given paths with `rows`. `column` is used only to name the new directories."""
        retained_paths = (
            set(self.tables[name].paths) - set(replaced_paths)
            if name in self
            else set()
        )
        paths = sorted(
            [*retained_paths, *self._write(name, rows, "parquet", column).paths]
        )
        self.tables[name] = StoredTable(
            rows.drop(column).schema.toNullable().jsonValue(), paths
        )

    def read_partitions(self, name: str, values: Iterable) -> DataFrame:
        """Read the partitions with the given date or numeric partition values."""
        return self.read(name, self._partition_paths(name, values))

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        values: Iterable,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions matching `values` with `rows`, sorted by `order` if given."""
        retained_paths = set()
        if name in self:
            retained_paths = set(self.tables[name].paths) - set(
                self._partition_paths(name, values)
            )
        if order:
            rows = rows.repartitionByRange(column, *order).sortWithinPartitions(
                column, *order
            )
        else:
            rows = rows.hint("rebalance", column)
        self._extend(name, rows, retained_paths, column)

    def link(self, name: str, source: str) -> None:
        """Shallow-clone table `source` as `name`. Files are immutable, so sharing them is safe."""
        self.tables[name] = self.tables[source]

    def commit(self, **notes) -> None:
        """Atomically publish all writes since the last commit."""
        self.notes.update(notes)
        version = self.version + 1
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        manifest = json.dumps(
            {"version": version, "notes": self.notes, "tables": tables}
        )
        files.create_text(
            self.spark, f"{self.root}/_commits/{version:010d}.json", manifest
        )
        self.version = version

    def unused_paths(self) -> list[str]:
        """List superseded and orphaned paths. Call only while no job is writing to this store."""
        used = {path for table in self.tables.values() for path in table.paths}
        ancestor_dirs = {dirname(path) for path in used} | {
            path.split("/")[0] for path in used
        }
        pending, unused = sorted(self.tables), []
        while pending:
            directory = pending.pop()
            for name in files.list_names(self.spark, f"{self.root}/{directory}"):
                path = f"{directory}/{name}"
                if path not in used:
                    (pending if path in ancestor_dirs else unused).append(path)
        return sorted(f"{self.root}/{path}" for path in unused)

    def _partition_paths(self, name: str, values: Iterable) -> list[str]:
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in values
        }
        return [
            path
            for path in self.tables[name].paths
            if path.rpartition("=")[2] in partition_values
        ]

    def _extend(
        self,
        name: str,
        rows: DataFrame,
        retained_paths: Iterable[str],
        partition_by: str | None = None,
    ) -> DataFrame:
        if name in self:
            rows = rows.to(StructType.fromJson(self.tables[name].schema))
        written_table = self._write(name, rows, "parquet", partition_by)
        self.tables[name] = replace(
            written_table, paths=sorted([*retained_paths, *written_table.paths])
        )
        return self.read(name, written_table.paths)

    def _write(
        self, name: str, rows: DataFrame, file_format: str, partition_by: str | None
    ) -> StoredTable:
        write_dir = f"{name}/v{self.version + 1}-{uuid4().hex[:12]}"
        output_path = f"{self.root}/{write_dir}"
        options = WRITE_OPTIONS[file_format]
        rows.write.save(output_path, file_format, partitionBy=partition_by, **options)
        paths = [write_dir]
        if partition_by:
            paths = [
                f"{write_dir}/{partition}"
                for partition in files.list_names(self.spark, output_path)
            ]
        return StoredTable(
            rows.schema.toNullable().jsonValue(), paths, file_format, partition_by
        )
