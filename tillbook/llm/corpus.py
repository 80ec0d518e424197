"""Shared Spark helpers for reading tables, handling document IDs and checkpointing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from tillbook.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `embeddings` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def sanitize_utf8(column_name: str, default: str = "") -> Column:
    """Replace nulls with `default` and invalid UTF-8 with U+FFFD so Python can decode the text."""
    return make_valid_utf8(coalesce(column_name, lit(default)))


def text_dedup_order() -> Column:
    """Return the sort key for deduplicating by `doc_id`; the row with the highest value is kept."""
    return xxhash64(text_or_empty())


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null ID and treating null text as empty."""
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.filter(col("doc_id").isNotNull())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count, before any AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files.

    Downstream steps read the checkpoint, so they survive executor loss. Without the cleanup, Spark
    would keep the shuffle files, which can be as large as the corpus, until a later GC.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
