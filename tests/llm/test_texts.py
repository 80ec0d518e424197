"""Tests that the NumPy text representations match pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tillbook.llm.repeats import BYTES, AnchoredWindows
from tillbook.llm.run_length_index import RunLengthIndex, build_suffix_array
from tillbook.llm.texts import (
    ASCII_LOWER,
    TokenizedTexts,
    iter_text_chunks,
    build_shingle_sets,
)

examples = settings(deadline=None, database=None, derandomize=True, max_examples=200)
TEXTS = st.lists(st.text("aAb \t\n\x0b\x00\x1cé ", max_size=60), min_size=1, max_size=6)
REPETITIVE_TEXTS = st.lists(
    st.text("ab \x00", max_size=40).map(str.encode), min_size=1, max_size=6
)


@examples
@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    texts = [text.encode() for text in [*texts, "x" * 30, "x" * 29 + "y", "x" * 31]]
    tokens = TokenizedTexts(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        tokens.data[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert list(tokens.counts) == [len(text.split()) for text in texts]
    hashes = tokens.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@examples
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_brute_force(texts, size):
    tokens = TokenizedTexts([text.encode() for text in texts], ASCII_LOWER)
    _, set_sizes = build_shingle_sets(tokens.hashes(), tokens.counts, size)
    assert list(set_sizes) == [len(brute_force.shingles(text, size)) for text in texts]


def test_chunking_preserves_complete_texts():
    column = pa.array(["skipped", "ab", None, "x" * 50, "", "é"])[1:]
    actual = [text for _, texts in iter_text_chunks(column, 4) for text in texts]
    assert actual == [b"ab", b"", b"x" * 50, b"", "é".encode()]
    assert list(iter_text_chunks(column[:0])) == []


@examples
@given(REPETITIVE_TEXTS, st.integers(1, 9), st.integers(0, 5))
def test_duplicate_windows_share_anchor_and_are_detected(texts, anchor_length, extra):
    length, seen = anchor_length + extra, {}
    runs = AnchoredWindows(BYTES, length, anchor_length).anchor_runs(texts)
    assert runs.size.sum() == sum(max(len(text) - length + 1, 0) for text in texts)
    for run_index, (text_index, start, size, anchor, is_periodic) in enumerate(
        zip(*runs)
    ):
        for window in (
            texts[text_index][pos : pos + length] for pos in range(start, start + size)
        ):
            assert len(window) == length
            if window in seen:
                assert seen[window][0] == anchor and (
                    seen[window][1] != run_index or is_periodic
                )
            seen[window] = anchor, run_index


@examples
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, *symbols, 0]
    suffix_array, rank = build_suffix_array(np.array(symbols))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    assert list(rank[suffix_array]) == list(range(len(symbols)))


@examples
@given(REPETITIVE_TEXTS, st.integers(1, 12))
def test_index_finds_first_occurrences(strings, length):
    strings = [*strings, b"b" + strings[0]]
    index, first_offsets = RunLengthIndex(strings), {}
    for start, string in zip(index.starts, strings):
        for pos in range(len(string) - length + 1):
            first_offsets.setdefault(string[pos : pos + length], start + pos)
    assert list(np.flatnonzero(index.first_occurrences(length))) == list(
        first_offsets.values()
    )


def test_index_size_stays_bounded_for_duplicate_texts():
    text = np.random.RandomState(0).bytes(200)
    baseline_runs, repeated_runs = (
        len(RunLengthIndex([text] * count).run_starts) for count in (1, 300)
    )
    assert repeated_runs <= baseline_runs + 2
