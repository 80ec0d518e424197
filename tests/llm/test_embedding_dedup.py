"""Tests that similar-vector groups match a brute-force all-pairs comparison in double precision."""

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, get_reference_sql
from tests.llm.brute_force import connected_components
from tests.llm.samples import (
    MAX_ID,
    track_tile_shuffle_rows,
    list_checkpoints,
    with_clashing_columns,
)
from tillbook.llm import embedding_dedup, queries
from tillbook.llm.embedding_dedup import (
    Quantised,
    find_candidate_pairs,
    similar_vector_groups,
)


def table(spark, rows, element_type="double"):
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return with_clashing_columns(df.coalesce(3))


def generate_clustered_vectors(count, dimensions, seed):
    """Generate unit vectors with many cosine similarities near 0.95; a third share one cluster."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(count // 4, size=count)
    )
    vectors = rng.standard_normal((count, dimensions))[cluster_ids]
    vectors += 0.25 * rng.standard_normal(vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [3, 64, 1500])
def test_candidate_pairs_have_full_recall_and_few_false_positives(dimensions):
    unit_vectors = generate_clustered_vectors(900, dimensions, seed=1)
    indices = np.arange(900)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    quantised = Quantised.unpacked(Quantised.of(unit_vectors).packed())
    a, b = map(
        np.concatenate, zip(*find_candidate_pairs(quantised, indices, indices, 0.94))
    )
    true_pairs = set(zip(*np.nonzero(cosines >= 0.94)))
    assert true_pairs and true_pairs <= set(zip(a, b))
    assert cosines[a, b].min() > 0.9


def assert_equals_brute_force(spark, unit_vectors, **options):
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    labels = connected_components(range(len(unit_vectors)), zip(*np.nonzero(adjacency)))
    checkpoints_before = list_checkpoints(spark)
    groups_df = similar_vector_groups(
        table(spark, enumerate(unit_vectors.tolist())), **options
    )
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
    assert_rows_equal(
        groups_df,
        [(n, int(adjacency[n].sum()), root, n == root) for n, root in labels.items()],
    )


@pytest.mark.parametrize("miss", [1e-6, 0])
def test_edges_are_counted_once_across_hash_tables_and_tiles(spark, miss):
    unit_vectors = generate_clustered_vectors(360, 16, seed=2)
    unit_vectors = np.vstack([unit_vectors, unit_vectors[:20], unit_vectors[:5]])
    assert_equals_brute_force(spark, unit_vectors, miss=miss, block_rows=50)


def test_dense_cluster_core_skips_tiled_self_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    cluster = (
        1
        + rng.standard_normal((600, 16))
        * np.where(np.arange(600) < 30, 0.3, 0.05)[:, None]
    )
    cluster = np.vstack([cluster, cluster[20:40]])
    shuffle_counts = track_tile_shuffle_rows(monkeypatch, embedding_dedup)
    unit_vectors = cluster / np.linalg.norm(cluster, axis=1, keepdims=True)
    assert_equals_brute_force(spark, unit_vectors, miss=0, block_rows=40)
    assert max(shuffle_counts) < 2 * len(cluster)


def test_only_candidate_vectors_are_shuffled_at_full_precision(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 64))
    vectors[:10] = vectors[10:20] + 0.1 * rng.standard_normal((10, 64))
    shuffle_counts = track_tile_shuffle_rows(monkeypatch, embedding_dedup)
    assert_equals_brute_force(
        spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    assert shuffle_counts == [300, 20]


def test_edge_case_vectors_and_threshold_boundary(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        *[(-1, [1.0, 0.0])] * 2,
        (2, make_unit_vector(0.95 + 1e-12, 1)),
        (3, make_unit_vector(0.95 - 1e-12, -1)),
        (4, [1e300, 1e299, 0.0]),
        (MAX_ID, [1e-300, 0.0, 0.0]),
        *[(5, [-1.0, 0.0]), (5, [-2.0, 0.0])],
    ]
    expected = [(n, 0, n, True) for n in (3, 5, *range(100, 112))]
    expected += [
        (-1, 1, -1, True),
        (2, 1, -1, False),
        (4, 1, 4, True),
        (MAX_ID, 1, 4, False),
    ]
    assert_rows_equal(similar_vector_groups(table(spark, rows)), expected)


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(similar_vector_groups(table(spark, [])), [])


def test_report_matches_reference_sql(spark, tmp_path):
    rows = [
        *enumerate(generate_clustered_vectors(200, 64, seed=3).tolist()),
        (-1, None),
        (-2, [0.0] * 64),
    ]
    table(spark, rows, "float").write.parquet(str(tmp_path / "embeddings.parquet"))
    query = queries.near_duplicate_embeddings
    assert_matches_sql(query(spark, str(tmp_path)), get_reference_sql(query), tmp_path)
