"""Tests that benchmark leaks are detected and clean documents retained. The items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    generate_words,
    generate_text,
    load_document_texts,
    with_clashing_columns,
)
from tillbook.llm import queries
from tillbook.llm.bm25 import Bm25Index
from tillbook.llm.corpus import read_table
from tillbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)

QUESTION = "Which Äpfel-sort does the baker’s clerk weigh first when the old shop opens at dawn?"
ANSWER = "The small green ones"


def items(spark, rows):
    df = spark.createDataFrame(rows, "item_id long, question string, answer string")
    return with_clashing_columns(df.coalesce(1))


@pytest.mark.parametrize("threshold", [0.11, 0.47, 0.83])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    entries = [
        rng.zipf(1.3, rng.integers(3, 30)).astype(np.uint64) % 500 for _ in range(700)
    ]
    passages = [rng.zipf(1.3, 60).astype(np.uint64) % 600 for _ in range(400)]
    doc_freq = Counter(word for entry in entries for word in set(entry.tolist()))
    mean_length = np.mean(list(map(len, entries)))
    expected = {}
    word_sets = [set(passage.tolist()) for passage in passages]
    for entry_id, entry in enumerate(entries):
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (
                2.2
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for word, term_freq in Counter(entry.tolist()).items()
        }
        for query, words in enumerate(word_sets):
            score = sum(weights[word] for word in words & weights.keys()) / sum(
                weights.values()
            )
            if score >= threshold:
                expected[query, entry_id] = score

    index = Bm25Index(entries)
    positions, terms = index.terms_of(np.concatenate(passages))
    hits = [
        hit
        for batch in index.search(positions // 60, terms, threshold)
        for hit in zip(*batch)
    ]
    assert expected and len(hits) == len(expected)
    assert all(
        math.isclose(score, expected[query, entry]) for query, entry, score in hits
    )


def test_finds_leaks_at_any_offset_and_in_any_shard(spark):
    long_item = generate_words(200, seed=1)
    benchmark_df = items(
        spark,
        [
            (1, QUESTION, ANSWER),
            (2, " ".join(long_item[:150]), " ".join(long_item[150:])),
        ]
        + [(n, generate_text(30, n), "yes") for n in range(10, 20)],
    )
    texts = {
        n: f"{generate_text(n, 100)} {QUESTION} {ANSWER} {generate_text(70 - n, 101)}"
        for n in range(71)
    }
    texts[100] = f"{generate_text(60_000, 102)} {' '.join(long_item)}"
    texts[101] = f"{generate_text(50, 103)} {' '.join(long_item[150:])}"
    leaks_df = find_leaks(documents(spark, texts), benchmark_df, shard_bytes=2500)
    expected = [(n, 1, 1.0, 1.0, 1.0) for n in range(71)]
    assert_rows_equal(
        leaks_df, [*expected, (100, 2, 1.0, 1.0, 1.0), (101, 2, 1.0, 0.0, 1.0)]
    )


def test_drops_edited_leaks_and_keeps_similar_clean_documents(spark):
    words = f"{QUESTION} {ANSWER}".split()
    dropped_rows = [
        (1, QUESTION.upper().replace("’", "'").replace(" ", ",\n")),
        (2, f"{QUESTION.replace('first', 'last')} Answer: {ANSWER}"),
        *[(3, QUESTION)] * 2,
        (None, "no id"),
    ]
    retained_rows = [
        (4, " ".join(random.Random(0).sample(words, len(words)))),
        (5, f"{ANSWER} are sold when the old shop opens. Is it so?"),
        *[(6, None)] * 2,
        (7, ""),
    ]
    edge_case_items = [(1, QUESTION, ANSWER)] * 2 + [
        (None, None, None),
        (2, "", ""),
        (3, "Is it", "so?"),
    ]
    docs = documents(spark, dropped_rows + retained_rows)
    clean_df = drop_contaminated(docs, items(spark, edge_case_items))
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df, collect_rows(documents(spark, retained_rows)))


def test_handles_invalid_utf8_without_modifying_text(spark):
    def create_text_df(id_column, rows):
        raw_df = spark.createDataFrame(rows, f"{id_column} long, text binary").coalesce(
            1
        )
        return raw_df.withColumn("text", raw_df.text.cast("string"))

    # Synthetic input: invalid bytes and texts truncated in the middle of a multi-byte character.
    docs = create_text_df(
        "doc_id", [(1, b"\xff\xfe " + QUESTION.encode()), (2, b"caf\xc3")]
    )
    benchmark_df = create_text_df("item_id", [(1, QUESTION.encode() + b" Caf\xc3")])
    clean_df = drop_contaminated(docs, split_questions_and_answers(benchmark_df))
    assert_rows_equal(clean_df.selectExpr("doc_id", "hex(text)"), [(2, "636166C3")])


def test_empty_benchmark_or_corpus_returns_no_leaks(spark):
    for rows in ([], [(1, None, "too short")]):
        assert_rows_equal(
            find_leaks(documents(spark, {1: QUESTION}), items(spark, rows)), []
        )
    assert_rows_equal(
        find_leaks(documents(spark, []), items(spark, [(1, QUESTION, ANSWER)])), []
    )


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Why 🥐?\nBecause 2.5 is."), (2, "No break"), (3, None)]
    split_df = split_questions_and_answers(
        spark.createDataFrame(rows, "item_id long, text string")
    )
    assert_rows_equal(
        split_df,
        [(1, "One. Why 🥐?\n", "Because 2.5 is."), (2, "No break", ""), (3, "", "")],
    )


def test_report_flags_exactly_the_documents_quoting_benchmark_items(spark, sample_dir):
    benchmark = collect_rows(read_table(spark, sample_dir, "benchmark"))
    benchmark = [(item_id, " ".join(text.split())) for item_id, text in benchmark]
    texts = {
        n: " ".join(text.split())
        for n, text in load_document_texts(spark, sample_dir).items()
    }
    leaks_by_doc = {
        n: sorted(i for i, item in benchmark if item in text)
        for n, text in texts.items()
    }
    report_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert any(leaks_by_doc.values())
    assert_rows_equal(
        report_df,
        [(n, bool(item_ids), item_ids) for n, item_ids in leaks_by_doc.items()],
    )
