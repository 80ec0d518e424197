"""Tests that MinHash near-duplicate groups match a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    MAX_ID,
    documents,
    generate_words,
    generate_text,
    track_tile_shuffle_rows,
    load_document_texts,
)
from tillbook.llm import minhash_dedup, queries
from tillbook.llm.minhash_dedup import drop_near_duplicates, near_duplicate_groups
from tillbook.llm.signatures import MinHasher


def mutate_text(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("common, own", [(0, 50), (50, 25), (8, 1)])
def test_jaccard_estimates_are_unbiased_and_retain_pairs_at_threshold(
    bits, common, own
):
    hasher = MinHasher(0.8, bits=bits)
    rng = np.random.default_rng(0)
    estimates = []
    similarity = common / (common + 2 * own)
    for _ in range(150):
        hashes = rng.integers(0, 2**64, common + 2 * own, np.uint64)
        pair_hashes = np.concatenate([hashes[:-own], hashes[own:]])
        band_keys, signatures = hasher.sign(pair_hashes, np.array([common + own] * 2))
        estimates += list(hasher.estimate(signatures[0], signatures[1:]))
        assert signatures[0].nbytes * 8 == 192 * bits
        if similarity == 0.8:
            assert (band_keys[0] == band_keys[1]).any() and estimates[
                -1
            ] >= hasher.cutoff
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.02)


def test_edge_case_texts_and_threshold_boundary(spark):
    words = generate_words(22, seed=1)
    long_doc = generate_words(60_000, seed=2)
    texts = {
        **{0: None, 1: None, 2: "", 3: " \n", 4: "One two", 5: "one\tTWO", 6: "one"},
        **{7: "É", 8: "é"},
        # Sharing 17 of 20 shingles meets the 85% threshold exactly; 16 of 20 is below it.
        **{9: " ".join(words), 10: " ".join(words[:19]), 11: " ".join(words[4:])},
        **{
            -3: "la " * 500,
            12: "la la la",
            13: " ".join(long_doc),
            MAX_ID: mutate_text(long_doc, 99, 0),
        },
    }
    expected = brute_force.near_duplicate_groups(texts, 3, 0.85)
    assert {n for n, *_, is_retained in expected if not is_retained} == {
        5,
        10,
        12,
        MAX_ID,
    }
    assert_rows_equal(near_duplicate_groups(documents(spark, texts), 3, 0.85), expected)


def test_large_near_duplicate_cluster_preserves_edges_across_blocks(spark):
    base = generate_words(150, seed=3)
    chain = generate_words(400, seed=4)
    texts = [mutate_text(base, 1 + n % 5, n) for n in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [texts[0]] * 90
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))
    groups_df = near_duplicate_groups(documents(spark, texts), block_rows=24)
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(texts, 5, 0.8))


def test_documents_sharing_only_boilerplate_are_not_compared_across_blocks(
    spark, monkeypatch
):
    texts = {
        n: f"{generate_text(75, seed=-1)} {generate_text(25, seed=1000 + n)}"
        for n in range(200)
    }
    shuffle_counts = track_tile_shuffle_rows(monkeypatch, minhash_dedup)
    groups_df = near_duplicate_groups(documents(spark, texts), block_rows=10)
    assert_rows_equal(groups_df, [(n, 96, n, True) for n in texts])
    assert shuffle_counts[1] == 0


def test_keeps_one_complete_row_per_group(spark):
    text = generate_text(100, seed=5)
    rows = [(None, "lost"), (1, text), (1, text), (2, f"{text} more")]
    rows += [(3, None), (4, "a"), (4, "b")]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    actual = collect_rows(deduped_df)
    assert deduped_df.columns == docs.columns and set(actual) <= set(collect_rows(docs))
    assert sorted(row[0] for row in actual) == [1, 3, 4]


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(documents(spark, [])), [])


def test_report_matches_brute_force(spark, small_dir):
    expected = brute_force.near_duplicate_groups(
        load_document_texts(spark, small_dir), 3, 0.85
    )
    assert_rows_equal(queries.near_duplicates(spark, small_dir), expected)
