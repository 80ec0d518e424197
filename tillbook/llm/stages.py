"""A resumable corpus pipeline runner. A failed run loses only the stage in progress."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull

from tillbook.llm.corpus import read_table
from tillbook.session import create_literal_df, run_with_metrics
from tillbook.sources import files
from tillbook.sources.scratch import temporary_copies
from tillbook.sources.store import TableStore

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Run the stages on the `documents` table, saving each stage's output in `work_dir`.

    A stage is skipped if it has already completed with the same upstream stage names and input
    files, so rename a stage whenever its code or settings change. Nothing is deleted.
    """
    names = [name for name, _ in stages]
    if len(set(names)) < len(names):
        raise ValueError("every stage needs a name of its own")
    store = TableStore(spark, work_dir)
    paths = (f"{data_dir}/{name}.parquet" for name in _INPUT_TABLES)
    fingerprints = {path: files.fingerprint(spark, path) for path in paths}
    finished = (
        store.notes["finished"] if store.notes.get("inputs") == fingerprints else []
    )
    metrics = [
        count("*").alias("rows"),
        zeroifnull(F.sum(octet_length("text"))).alias("bytes"),
    ]

    docs = read_table(spark, data_dir, "documents")
    for index, (name, stage) in enumerate(stages):
        if index == len(finished) or finished[index][0] != name:
            with temporary_copies():
                output = stage(spark, docs, data_dir)
                _, metric_values = run_with_metrics(
                    output, metrics, partial(store.replace, name)
                )
            finished = [*finished[:index], [name, *metric_values]]
            store.commit(inputs=fingerprints, finished=finished)
        log.info("%s: %d documents, %d bytes of text", *finished[index])
        docs = store.read(name)
    return docs


def read_funnel_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return each finished stage's output document and byte counts, as recorded at write time."""
    finished = TableStore(spark, work_dir).notes.get("finished", [])
    rows = [(position, *stage) for position, stage in enumerate(finished, 1)]
    return create_literal_df(
        spark, rows, "place int, stage string, documents bigint, text_bytes bigint"
    )
