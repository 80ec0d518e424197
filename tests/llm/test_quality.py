"""Tests for the quality model's held-out accuracy and edge case handling."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import documents, load_document_texts, with_clashing_columns
from tillbook.llm import queries
from tillbook.llm.corpus import read_table
from tillbook.llm.quality import STATISTICS, fit_quality_model, compute_text_statistics


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return queries.quality_scores(spark, sample_dir)


def test_held_out_documents_are_classified_accurately(spark, sample_dir, scores):
    held_out_df = scores.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    recall_df = held_out_df.groupBy("quality").agg(
        avg(expr("int(predicted = quality)"))
    )
    (_, low_quality_recall), (_, high_quality_recall) = sorted(collect_rows(recall_df))
    assert low_quality_recall >= 0.9 and high_quality_recall >= 0.98


def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, sample_dir, scores, tmp_path
):
    labelled_df = read_table(spark, sample_dir, "labels").join(scores, "doc_id")
    flipped_df = labelled_df.select(
        "doc_id", expr("if(held_out, 1 - quality, quality) AS quality")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents(spark, load_document_texts(spark, sample_dir)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)), collect_rows(scores)
    )


def test_scores_match_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    is_good = np.arange(300) % 3 > 0
    features = (
        rng.normal(size=(300, len(STATISTICS))) * np.where(is_good, 1, 1.5)[:, None]
    )
    schema = "doc_id long, statistics array<double>"
    stats_df = spark.createDataFrame(enumerate(features.tolist()), schema)
    model = fit_quality_model(
        stats_df, labels(spark, enumerate(map(int, is_good))), 0, shrinkage=0.2
    )

    def density(samples):
        covariance = 0.8 * np.cov(samples.T, bias=True) + 0.2 * np.diag(
            features.var(axis=0) + 1e-4
        )
        offsets = features - samples.mean(axis=0)
        distances = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        return (
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    expected = density(features[is_good]) / (
        density(features[is_good]) + density(features[~is_good])
    )
    assert_rows_equal(
        stats_df.select("doc_id", model.score_statistics("statistics")),
        enumerate(expected),
    )


def test_scores_edge_cases_and_preserves_high_quality_rows(spark, sample_dir, scores):
    corpus_df = read_table(spark, sample_dir, "documents")
    model = fit_quality_model(
        compute_text_statistics(corpus_df), read_table(spark, sample_dir, "labels")
    )
    good_texts = [
        row.text
        for row in corpus_df.join(scores, "doc_id").filter("predicted = 1").collect()
    ]
    prose = [
        (None, max(good_texts, key=len)),
        (1, "\n".join(sorted(set(good_texts)))),
    ] * 2
    spam = [(2, "buy " * 100_000), (3, "WIN!!! $$$ " * 40)]
    assert_rows_equal(
        model.keep_good(documents(spark, prose + spam)),
        collect_rows(documents(spark, prose)),
    )
    blank_scores_df = documents(spark, {1: None, 2: "", 3: " \n"}).select(
        model.score_text("text")
    )
    (null_score,), (empty_score,), (whitespace_score,) = collect_rows(blank_scores_df)
    assert (
        null_score == pytest.approx(empty_score)
        and 0 <= empty_score <= 1
        and 0 <= whitespace_score <= 1
    )
    assert_rows_equal(model.keep_good(documents(spark, [])), [])


@pytest.mark.parametrize(
    "rows, score",
    [
        ([], 1 / 2),
        ([(1, 1), (2, 1), (3, None), (None, 0)], 3 / 4),
        ([(1, 1), (1, 0), (2, 7)], 1 / 3),
    ],
)
def test_falls_back_to_smoothed_prior_when_class_is_missing(spark, rows, score):
    docs_df = documents(spark, [(1, "Some words."), (2, "!!!"), (3, None), (None, "x")])
    model = fit_quality_model(compute_text_statistics(docs_df), labels(spark, rows))
    assert_rows_equal(docs_df.select(model.score_text("text")), [(score,)] * 4)
