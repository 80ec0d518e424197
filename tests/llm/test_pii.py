"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import itertools
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    load_document_texts,
)
from tillbook.llm import queries
from tillbook.llm.crf import ChainCrf
from tillbook.llm.pii import find_personal_data, mask_personal_data, train_tagger
from tillbook.llm.pii_examples import SCHEMA, generate_labelled_examples
from tillbook.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [*"a@._ -(0", "@b.c", "+1", "255.", "256", "1.2", "4111", "0" * 7]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(
        sum(map(int, str(d * (1 + i % 2)))) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return ":" in value or all(int(octet) <= 255 for octet in value.split("."))
    checks = {
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


def extract_pii_values(tagger, text):
    ((_, spans),) = tagger.spans(pa.array([text]))
    return [(span.kind, text[span.start : span.end]) for span in spans]


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert sorted(span[:3] for span in find_pattern_spans(text)) == sorted(
        find_reference_spans(text)
    )


def path_scores(crf, features, token_types):
    """Return the score of every possible label path for a single sequence."""
    emissions = [
        sum(
            crf.weights[offset, features[token_types[pos + offset - 1]]].sum(axis=0)
            for offset in range(3)
        )
        for pos in range(1, len(token_types) - 1)
    ]
    return {
        path: sum(scores[label] for scores, label in zip(emissions, path))
        + sum(
            crf.transitions[transition]
            for transition in itertools.pairwise((0, *path, 0))
        )
        for path in itertools.product(range(3), repeat=len(emissions))
    }


def generate_crf_inputs(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(
        rng.normal(size=(3, 6, 3)) + [seed % 4 / 3, 0, 0], rng.normal(size=(3, 3))
    )
    return crf, rng.integers(6, size=(5, 2)), np.array([0, *rng.integers(1, 5, 5), 0])


@pytest.mark.parametrize("seed", range(24))
def test_viterbi_finds_highest_scoring_path(seed):
    crf, features, token_types = generate_crf_inputs(seed)
    sequences = [np.append(token_types[:3], 0), token_types]
    best_paths = [
        max(s, key=s.get)
        for s in (path_scores(crf, features, seq) for seq in sequences)
    ]
    decoded = crf.decode(features, np.concatenate(sequences))
    assert list(decoded) == [label for path in best_paths for label in (0, *path, 0)]


def test_gradients_match_finite_differences():
    crf, features, token_types = generate_crf_inputs(0)
    labels = (1, 2, 0, 0, 1)

    def compute_loss():
        scores = path_scores(crf, features, token_types)
        return np.logaddexp.reduce(list(scores.values())) - scores[labels]

    gradients = crf.gradients(features, token_types, np.array([0, *labels, 0]))
    base_loss = compute_loss()
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_tagger_precision_and_recall_on_held_out_sentences(spark, tagger):
    rows = generate_labelled_examples(spark, seed=1).collect()
    results = tagger.spans(pa.array([row.text for row in rows]))
    predicted = {
        (i, *span[:3]) for i, (_, spans) in enumerate(results) for span in spans
    }
    expected = {
        (i, *span)
        for i, row in enumerate(rows)
        for span in row.spans
        if is_valid(span.kind, row.text[span.start : span.end])
    }
    regex_spans = {
        (i, *span)
        for i, row in enumerate(rows)
        for span in find_reference_spans(row.text)
    }
    assert (
        len(predicted & expected)
        >= 0.95 * len(expected)
        > 2 * len(regex_spans & expected)
    )
    assert len((predicted - regex_spans) & expected) >= 0.98 * len(
        predicted - regex_spans
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Früh 🥐 call (212) 555-0142, please", [("phone", "(212) 555-0142")]),
        (
            "write to jane.doe[at]example.org today",
            [("email", "jane.doe[at]example.org")],
        ),
        ("her number is 900-12-3456.", [("id_number", "900-12-3456")]),
        ("from 2001:db8::8a2e:370:7334 again", [("ip", "2001:db8::8a2e:370:7334")]),
        (
            "see +1 (212) 555-0142 4111111111111111 now",
            [("phone", "+1 (212) 555-0142"), ("card", "4111111111111111")],
        ),
        ("order 4111111111111112 from 300.1.2.3", []),
        (
            "Version 2.0. On 2016-01-05 at 10:30:00 we sold 1,200,000 for $19.99 (up 12%)",
            [],
        ),
    ],
)
def test_tagger_detects_pii_missed_by_patterns_without_false_positives(
    tagger, text, expected
):
    assert extract_pii_values(tagger, text) == expected


def test_tagger_learns_entity_types_from_training_data(spark):
    rows = [
        (f"{'we ' * n}met Dr. Ab today", [("name", 3 * n + 4, 3 * n + 10)])
        for n in range(9)
    ]
    rows += [("We met them. So it goes", None), (None, [])]
    custom_tagger = train_tagger(spark.createDataFrame(rows, SCHEMA))
    assert extract_pii_values(custom_tagger, "ask Mr. Quill about it") == [
        ("name", "Mr. Quill")
    ]
    untrained_tagger = train_tagger(spark.createDataFrame([], SCHEMA))
    assert extract_pii_values(untrained_tagger, "212-555-0142 a@example.org") == [
        ("email", "a@example.org")
    ]


def test_detection_and_masking_handle_edge_cases(spark, tagger):
    long_text = f"{generate_text(30_000, seed=1)} {'x' * 200_000} {'7' * 200_000} "
    rows = [(None, "a@example.org"), (1, None), (2, ""), (3, f"{long_text}10.0.0.1")]
    rows += [(4, "é 10.0.0.1@example.org!")] * 2
    docs_df = documents(spark, rows)
    spans_df = find_personal_data(docs_df, tagger).select(
        "doc_id", "spans.kind", "spans.start"
    )
    expected = [
        (None, ["email"], [0]),
        (1, [], []),
        (2, [], []),
        (3, ["ip"], [len(long_text)]),
    ]
    assert_rows_equal(spans_df, expected + [(4, ["email", "ip"], [2, 2])] * 2)
    masked = [
        (None, "[EMAIL]"),
        (1, None),
        (2, ""),
        (3, f"{long_text}[IP]"),
        *[(4, "é [EMAIL]!")] * 2,
    ]
    assert_rows_equal(
        mask_personal_data(docs_df, tagger),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in masked],
    )
    for transform in (find_personal_data, mask_personal_data):
        assert_rows_equal(transform(documents(spark, []), tagger), [])


def test_report_counts_and_digest_match_reference_patterns(spark, sample_dir):
    texts = load_document_texts(spark, sample_dir)
    for doc_id, *counts, digest, spans in collect_rows(
        queries.personal_data(spark, sample_dir)
    ):
        reference_spans = find_reference_spans(texts.pop(doc_id))
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        assert counts == [
            sum(span[0] == kind for span in reference_spans) for kind in PATTERN_KINDS
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
    assert not texts
