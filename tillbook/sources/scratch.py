"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_MATERIALIZATIONS: ContextVar[list[DataFrame]] = ContextVar("scoped_copies")
_BUCKET_KEYS: dict[str, frozenset[str]] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # In local mode all tasks run on this machine, so the local temp directory is sufficient.
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty, session-scoped directory that all executors can access."""
    return files.make_temporary_folder(
        spark, _get_scratch_root(spark), f"tillbook-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads them back.

    This survives executor loss, truncates the lineage, and gives the planner accurate size
    statistics. The data is kept until it is released or its `temporary_copies` block or session ends.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "saved")
    rows.write.parquet(f"{scratch_dir}/rows")
    return _track_materialization(
        spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows"), scratch_dir
    )


def materialize_in_buckets(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize `rows` bucketed by `keys`, so grouping by them or a superset avoids a shuffle."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "saved")
    table_name = f"buckets_{uuid4().hex}"
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=files.qualify_path(spark, f"{scratch_dir}/{table_name}"),
    )
    # Strip the table qualifier, or the columns would not be recognised as equivalent in a union.
    bucketed_df = spark.table(table_name).toDF(*rows.columns)
    # Bucketing requires a table, but the DataFrame retains the bucket spec once it is dropped.
    spark.sql(f"DROP TABLE {table_name}")
    _BUCKET_KEYS[table_name] = frozenset(keys)
    return _track_materialization(bucketed_df, scratch_dir)


def is_bucketed(rows: DataFrame, keys: Collection[str]) -> bool:
    """Return whether `rows` reads only from materializations bucketed by a subset of `keys`."""
    if not _BUCKET_KEYS or rows.isStreaming:
        return False
    bucket_key_sets = {
        _BUCKET_KEYS.get(path.split("/")[-2]) for path in rows.inputFiles()
    }
    return bool(bucket_key_sets) and all(
        key_set and key_set.issubset(keys) for key_set in bucket_key_sets
    )


def _track_materialization(df: DataFrame, scratch_dir: str) -> DataFrame:
    _MATERIALIZED_DIRS[df] = scratch_dir
    _SCOPED_MATERIALIZATIONS.get([]).append(df)
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, ignoring others. Call after their last use."""
    for df in dfs:
        if scratch_dir := _MATERIALIZED_DIRS.pop(df, None):
            files.remove_temporary_folder(df.sparkSession, scratch_dir)


@contextmanager
def temporary_copies() -> Iterator[None]:
    """Release all DataFrames materialized inside the block when it exits."""
    materialized_dfs: list[DataFrame] = []
    token = _SCOPED_MATERIALIZATIONS.set(materialized_dfs)
    try:
        yield
    finally:
        _SCOPED_MATERIALIZATIONS.reset(token)
        release(*materialized_dfs)


def keeps_only_its_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `build` to release its intermediates. It must return a DataFrame it materialized."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_copies():
            result = build(*args, **kwargs)
            _SCOPED_MATERIALIZATIONS.get().remove(result)
        _SCOPED_MATERIALIZATIONS.get([]).append(result)
        return result

    return wrapper
