"""Synthetic texts and small DataFrames for tests."""

import random
import string

from pyspark.sql.functions import explode, lit

from tests.compare import collect_rows
from tillbook.llm.corpus import read_table
from tillbook.sources import files

MAX_ID = 2**63 - 1

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor blob block component count digest end key kept lot node place pos rank rate row score "
    "size spans start statistics weight a.b"
).split()


def generate_words(count, seed):
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éßї"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(generate_words(word_count, seed))


def with_clashing_columns(frame):
    return frame.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    """Build a DataFrame from an id-to-text dict or pairs, adding columns with conflicting names."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return with_clashing_columns(df.coalesce(3))


def load_document_texts(spark, data_dir):
    return dict(
        collect_rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )


def track_tile_shuffle_rows(monkeypatch, module):
    """Return a list that records how many rows each `module.compare_in_tiles` call shuffles."""
    compare_in_tiles = module.compare_in_tiles
    counts = []

    def spy(df, *args):
        counts.append(df.select(explode("partners")).count())
        return compare_in_tiles(df, *args)

    monkeypatch.setattr(module, "compare_in_tiles", spy)
    return counts


def list_checkpoints(spark):
    return set(files.list_names(spark, spark.conf.get("spark.checkpoint.dir")))
