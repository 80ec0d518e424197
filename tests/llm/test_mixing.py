"""Tests for source mixing: target proportions, Poisson sampling and deterministic shuffling."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import with_clashing_columns
from tillbook.llm import queries
from tillbook.llm.corpus import read_table
from tillbook.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_temperature_weights,
)


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def corpus(spark):
    """Build equal-length documents: 30,000 from `web`, 9,990 from `books` and 10 from `rare`."""
    doc_id = col("id")
    source = (
        when(doc_id < 30_000, "web").when(doc_id < 39_990, "books").otherwise("rare")
    )
    columns = {"doc_id": doc_id, "text": lit("words"), "source": source}
    return spark.range(40_000).withColumns(columns).drop("id")


def test_poisson_sampling_matches_target_proportions(spark):
    weights_df = weights(spark, [("web", 3.0), ("books", 4.0), ("rare", 3.0)])
    rates = {"web": 0.6, "books": 24_000 / 9_990, "rare": 1800.0}
    assert_rows_equal(
        compute_sampling_rates(corpus(spark), weights_df, epochs=1.5), rates.items()
    )
    ids = (
        mix_sources(corpus(spark), weights_df, epochs=1.5)
        .toArrow()["doc_id"]
        .to_numpy()
    )
    web, books, rare = np.split(np.bincount(ids, minlength=40_000), [30_000, 39_990])
    for counts, rate in ((web, rates["web"]), (books, rates["books"])):
        for count in range(8):
            pmf = math.exp(-rate) * rate**count / math.factorial(count)
            assert (counts == count).mean() == pytest.approx(
                pmf, abs=2 / math.sqrt(len(counts))
            )
    assert all(abs(rare - 1800) < 4 * math.sqrt(1800)) and len(set(rare)) > 5
    for chunk in np.array_split(ids, 10):
        assert (chunk < 30_000).mean() == pytest.approx(0.3, abs=0.03)


def test_row_order_depends_on_seed_not_partitioning(spark):
    docs = corpus(spark).where("doc_id % 20 = 0")
    weights_df = compute_temperature_weights(docs)
    assert_rows_equal(
        weights_df, [("web", math.sqrt(1500 * 5)), ("books", math.sqrt(500 * 5))]
    )
    baseline = collect_rows(mix_sources(docs, weights_df))
    assert baseline == collect_rows(mix_sources(docs.repartition(5), weights_df))
    assert baseline != collect_rows(mix_sources(docs, weights_df, seed=1))


def test_edge_case_rows_and_weights(spark):
    retained_rows = [
        (1, "x" * 100_000, None),
        (2, None, None),
        (None, "y" * 100_000, "a"),
        (3, "", "a"),
    ]
    dropped_rows = [
        (4, "text", "unweighted"),
        (5, "text", "nan"),
        (6, "text", "zero"),
        (7, "", "blank"),
    ]
    rows = [*retained_rows, retained_rows[-1], *dropped_rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = with_clashing_columns(docs)
    target_weights = [
        (None, 2.0),
        ("a", 1.0),
        ("a", 1.0),
        ("a", None),
        ("nan", math.nan),
        ("zero", 0.0),
    ]
    target_weights = weights(spark, [*target_weights, ("blank", 5.0), ("absent", 5.0)])
    assert_rows_equal(
        compute_sampling_rates(docs, target_weights), [(None, 1.00006), ("a", 1.00006)]
    )
    mixed_df = mix_sources(docs, target_weights, epochs=12)
    actual = collect_rows(mixed_df)
    assert mixed_df.columns == docs.columns and set(actual) <= set(collect_rows(docs))
    counts = Counter(row[:3] for row in actual)
    assert set(counts) == set(retained_rows) and counts[retained_rows[-1]] % 2 == 0
    assert_rows_equal(mix_sources(docs.limit(0), target_weights), [])
    assert_rows_equal(mix_sources(docs, target_weights.limit(0)), [])


def test_source_mix_plan_has_no_python_udfs(spark, small_dir, capsys):
    mixed_df = queries.source_mix(spark, small_dir)
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert set(collect_rows(mixed_df)) < set(
        collect_rows(read_table(spark, small_dir, "documents"))
    )
