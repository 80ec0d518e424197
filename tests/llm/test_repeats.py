"""Tests for passage and byte-level deduplication against brute-force reference implementations."""

import random
from functools import partial
from hashlib import sha256

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    get_reference_sql,
)
from tests.faults import settings
from tests.llm import brute_force
from tests.llm.samples import (
    MAX_ID,
    documents,
    generate_words,
    generate_text,
    load_document_texts,
)
from tillbook.llm import queries, repeats
from tillbook.llm.substring_dedup import compact_paths, remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture
def many_tasks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_BUCKET_BYTES", 1000)
    with settings(spark, SMALL_PARTITIONS_CONF):
        yield


def generate_edge_case_texts():
    passage = generate_words(120, seed=1)
    long_text = generate_text(40_000, seed=2)
    return {
        -5: " ".join(passage),
        0: None,
        1: "",
        2: " \n\t ",
        3: f"{generate_text(30, 3)} {' '.join(passage[:49])} {generate_text(30, 4)}",
        4: f"{generate_text(30, 5)}\n{'  '.join(passage[10:60])}\t{generate_text(30, 6)}",
        5: " ".join(passage).upper(),
        6: " ".join(passage),
        7: "short copy",
        8: "short copy",
        9: "echo " * 300,
        10: "echo " * 50,
        11: "z" * 101,
        12: f"{generate_text(70, 7)} and {generate_text(70, 7)}",
        13: "🥐" * 40,
        14: long_text,
        MAX_ID: f"{long_text[-900:]} between {long_text[5000:5900]}",
    }


def generate_small_vocabulary_texts(seed):
    """Generate texts from a tiny vocabulary so that their graph has many branches and cycles."""
    rng = random.Random(seed)
    return {
        doc_id: " ".join(rng.choices(["a", "b", "é"], k=rng.randint(0, 40)))
        for doc_id in range(60)
    }


def test_passage_dedup_handles_edge_cases(spark):
    result_df = remove_repeated_passages(documents(spark, generate_edge_case_texts()))
    assert_rows_equal(
        result_df, brute_force.without_repeated_passages(generate_edge_case_texts(), 50)
    )


def test_byte_dedup_handles_edge_cases(spark):
    result_df = remove_repeated_bytes(documents(spark, generate_edge_case_texts()))
    assert_rows_equal(
        result_df, brute_force.without_repeated_bytes(generate_edge_case_texts(), 100)
    )


@pytest.mark.parametrize("window", [2, 7])
def test_passage_dedup_handles_graph_branches_and_cycles(
    spark, many_tasks_and_buckets, window
):
    texts = generate_small_vocabulary_texts(window)
    result_df = remove_repeated_passages(documents(spark, texts), window)
    assert_rows_equal(result_df, brute_force.without_repeated_passages(texts, window))


def test_byte_dedup_shards_line_shared_by_all_documents(spark, many_tasks_and_buckets):
    texts = {
        doc_id: f"{text[:9]}a shared header{text[9:]}"
        for doc_id, text in generate_small_vocabulary_texts(1).items()
    }
    result_df = remove_repeated_bytes(
        documents(spark, texts), length=18, pieces_per_anchor=2
    )
    assert_rows_equal(result_df, brute_force.without_repeated_bytes(texts, 18))


def test_compacted_paths_end_at_branch_nodes(spark):
    rows = [(1, 0, b"a b c d e f g"), (2, 10, b"x b c d e f y")]
    segments_df = spark.createDataFrame(rows, "doc_id long, start long, content binary")
    paths_df = compact_paths(segments_df, 3)
    expected = [
        (1, 0, 1, b"a b c"),
        (1, 1, 4, b"b c d e f"),
        (1, 4, 5, b"e f g"),
        (2, 10, 11, b"x b c"),
        (2, 11, 14, b"b c d e f"),
        (2, 14, 15, b"e f y"),
    ]
    assert_rows_equal(
        paths_df,
        [(*location, sha256(content).digest()) for *location, content in expected],
    )


@pytest.mark.parametrize(
    "remove",
    [
        partial(remove_repeated_passages, window=2),
        partial(remove_repeated_bytes, length=5),
    ],
)
def test_handles_null_ids_duplicate_ids_and_empty_input(spark, remove):
    rows = [(None, "one two"), (1, "one two"), (1, "one two"), (2, "this"), (2, "that")]
    first, second = sorted(collect_rows(remove(documents(spark, rows))))
    assert (first[0], first[2], len(first[3])) == (1, [], 7)
    assert (second[0], second[2], len(second[3])) == (2, [], 4)
    assert_rows_equal(remove(documents(spark, [])), [])


def test_passage_report_matches_reference_sql(spark, small_dir):
    query = queries.repeated_passages
    assert_matches_sql(query(spark, small_dir), get_reference_sql(query), small_dir)


def test_byte_report_matches_brute_force(spark, small_dir):
    texts = load_document_texts(spark, small_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force.without_repeated_bytes(
            texts, 100
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, small_dir), expected)
