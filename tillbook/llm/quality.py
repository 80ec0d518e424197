"""Text quality scoring with regularised quadratic discriminant analysis (Friedman, JASA 1989).

Text statistics cluster tightly for prose but vary in all directions for low-quality text. The
classes are not linearly separable, so each is modelled as a Gaussian with its own covariance.
Fitting needs only sums and cross-products, so it takes one aggregation over all labelled rows.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tillbook.llm.arrays import sizes_to_offsets, segment_ids
from tillbook.llm.corpus import checkpoint_step
from tillbook.llm.texts import (
    ASCII_LOWER,
    TokenizedTexts,
    iter_text_chunks,
    pack_texts,
    build_shingle_sets,
    sort_and_flag_distinct,
)
from tillbook.operators.joins import join_dimension

STATISTICS = (
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "word_length",
    "short_words",
    "commonest_word",
    "repeated_trigrams",
)

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    set(string.punctuation) - set(_PUNCTUATION),
    _PUNCTUATION,
)
_BYTE_CLASS_TABLE = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        if chr(code) in chars
    )
    for code in range(256)
)

# Smoothing pseudocounts added to text lengths, so one unusual word cannot dominate a short text.
_PRIOR_BYTES, _PRIOR_WORDS = 200, 30


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics`, checkpointed so texts are read once and never shuffled."""
    return checkpoint_step(
        documents.select("doc_id", _statistics_column("text").alias("statistics"))
    )


class _Gaussian(NamedTuple):
    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        """Precompute the inverse Cholesky factor, so scoring takes one triangular product."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Classifier that scores a text by its probability of being labelled good.

    Scores depend only on the text, which is never truncated, so identical texts get the same
    score. Null is treated as an empty string and scored normally.
    """

    bad: _Gaussian
    good: _Gaussian

    def score_statistics(self, statistics: Column | str) -> Column:
        """Score a statistics column produced by `compute_text_statistics`."""

        def score(column: pa.Array) -> pa.Array:
            return self._scores(
                column.flatten().to_numpy().reshape(-1, len(STATISTICS))
            )

        return arrow_udf(score, "double")(statistics)

    def score_text(self, text: Column | str) -> Column:
        def score(column: pa.Array) -> pa.Array:
            return self._scores(_compute_statistics_in_chunks(column))

        return arrow_udf(score, "double")(text)

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving duplicates and all columns."""
        return documents.filter(self.score_text("text") >= min_score)

    def _scores(self, features: np.ndarray) -> pa.Array:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on `compute_text_statistics` output and `labels` with a `quality` of 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the
    overall variances by `shrinkage`. Invalid or null labels and null ids are ignored. If an id has
    multiple labels, the lowest is used. If either class has no rows, every text gets the same
    score: the smoothed proportion of good rows, or 0.5 for empty input.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("int").alias("quality"))
    terms = [lit(1.0), *(col("statistics")[i] for i in range(len(STATISTICS)))]
    upper_indices = np.triu_indices(len(terms))
    products = (
        F.sum(terms[row] * terms[column]) for row, column in zip(*upper_indices)
    )
    class_sums = (
        join_dimension(statistics, valid_labels, "doc_id", "inner")
        .groupBy("quality")
        .agg(*products)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for quality, *sums in class_sums.collect():
        moments[quality][upper_indices] = moments[quality].T[upper_indices] = sums

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall_params = _mean_and_covariance(moments.sum(axis=0))
    class_params = (
        list(map(_mean_and_covariance, moments))
        if counts.all()
        else [overall_params, overall_params]
    )
    pooled_covariance = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_params)
    )
    variances = np.diag(np.diag(overall_params[1]) + 1e-4)

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled_covariance
        return (1 - shrinkage) * blended + shrinkage * variances

    return QualityModel(
        *(
            _Gaussian.of(mean, regularise(covariance), prior)
            for (mean, covariance), prior in zip(class_params, priors)
        )
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _statistics_column(text_col: str) -> Column:
    def extract_statistics(column: pa.Array) -> pa.Array:
        offsets = np.arange(len(column) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(
            offsets, _compute_statistics_in_chunks(column).ravel()
        )

    return arrow_udf(extract_statistics, "array<double>")(text_col)


def _compute_statistics_in_chunks(column: pa.Array) -> np.ndarray:
    chunk_statistics = (
        _compute_statistics(texts) for _, texts in iter_text_chunks(column)
    )
    return np.vstack([np.empty((0, len(STATISTICS))), *chunk_statistics])


def _compute_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute `STATISTICS` per text, applying arcsin(sqrt) to ratios to stabilise variance."""
    data, starts, sizes = pack_texts(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    bounds = np.append(starts, len(data))

    def count_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))

    def arcsin_sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / total))

    words = TokenizedTexts(texts, ASCII_LOWER)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = words.counts
    _, n_distinct_trigrams = build_shingle_sets(hashes, n_words, 3)
    run_starts = np.flatnonzero(sort_and_flag_distinct(hashes, n_words))
    max_word_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_word_frequency,
        segment_ids(n_words)[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )
    n_word_bytes = np.diff(sizes_to_offsets(lengths)[words.offsets])
    smoothed_n_words = n_words + _PRIOR_WORDS
    return np.column_stack(
        [
            *(
                arcsin_sqrt_ratio(
                    count_per_text(byte_classes == class_index + 1, bounds),
                    sizes + _PRIOR_BYTES,
                )
                for class_index in range(len(_BYTE_CLASSES))
            ),
            # The prior assumes a mean word length of 5 and that a third of words are short.
            np.log((n_word_bytes + 5 * _PRIOR_WORDS) / smoothed_n_words),
            arcsin_sqrt_ratio(
                count_per_text(lengths <= 3, words.offsets) + _PRIOR_WORDS / 3,
                smoothed_n_words,
            ),
            arcsin_sqrt_ratio(max_word_frequency, smoothed_n_words),
            arcsin_sqrt_ratio(
                np.maximum(n_words - 2 - n_distinct_trigrams, 0), smoothed_n_words
            ),
        ]
    )
