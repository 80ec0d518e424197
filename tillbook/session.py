"""SparkSession setup and session-level helpers for jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance, not results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions, Spark averages shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A staged job generates several hundred classes and reuses them on its next run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keeps streaming state on local disk and in the checkpoint instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs can use idle executor capacity.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run unrelated zero-argument actions concurrently using `run_in_parallel`."""
    return run_in_parallel(spark, lambda action: action(), actions)


def run_with_metrics(
    df: DataFrame, metrics: Sequence[Column], action: Callable[[DataFrame], Result]
) -> tuple[Result, Row]:
    """Run an action that reads all of `df`, collecting named aggregate metrics in the same pass."""
    observation = Observation()
    result = action(df.observe(observation, *metrics))
    try:
        return result, Row(**observation.get)
    except Py4JJavaError:
        # Spark prunes empty plan branches along with their observed metrics, so recompute them.
        return result, df.agg(*metrics).first()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows without starting a Python worker."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    typed_values = values.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(typed_values))
