"""Group near-duplicate embeddings using tiled int8 dot products with rigorous error bounds.

Each unit vector u is quantised as s q + e, with q in int8 and |e| known. The dot product of two
quantised vectors differs from their cosine by at most |e| + |e'| + |e| |e'|. Each tile multiplies
its q in bulk and recomputes in double precision only the pairs that this bound cannot rule out.

Comparing all pairs would be quadratic, so random-hyperplane LSH (Charikar, STOC 2002) first hashes
the vectors into buckets of about one tile each, in several hash *tables*. The number of tables is
chosen so that a pair at the threshold fails to collide with at most a given, small probability.

Only the int8 codes are shuffled for every table. A full-precision vector is shuffled only for the
tables in which it has a candidate match. Tables are processed in batches, each checkpointed before
the next starts, so shuffle disk usage does not grow with the number of tables.

Hyperplanes cannot split a dense cluster of near-duplicates. However, vectors within half the
threshold angle of its centroid (its *core*) are guaranteed to be linked to each other, so they are
compared only with vectors outside the core.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    lit,
    zeroifnull,
)

from tillbook.llm.corpus import checkpoint_step
from tillbook.llm.tiles import (
    compare_in_tiles,
    assign_blocks_by_component,
    assign_blocks,
    find_oversized_buckets,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import deduplicate_keep_last, union_by_name
from tillbook.sources.scratch import keeps_only_its_result, release

_BUCKET_KEY = ["table", "bucket", "bytes"]
_TABLES_PER_BATCH = 8
_VECTOR_BYTES_PER_BLOCK = 8 << 20
_DOT_PRODUCTS_PER_BATCH = 1 << 19
_COMPONENTS_PER_BATCH = 1 << 18

# Allows for float32 rounding in the stored errors and in scaling the exact integer products.
_COSINE_TOLERANCE = 1e-5


@keeps_only_its_result
def similar_vector_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss: float = 1e-6,
    block_rows: int = 8192,
) -> DataFrame:
    """Group similar vectors, returning `vec_id`, `n_links`, `component_id` and a `kept` flag.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`, and
    `component_id` is the smallest ID in the connected component. Pairs below the threshold are
    never linked. A pair exactly at the threshold is missed with probability at most `miss`, and
    closer pairs far less often; `miss=0` compares all pairs. `block_rows` limits the task size.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are two vectors of different dimensions. Exact duplicates are compared once but counted per
    occurrence. Rows with a null ID are dropped, and rows sharing an ID are deduplicated to one
    vector, chosen by its hash. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < threshold < 1 or not 0 <= miss < 1:
        raise ValueError("need 0 < threshold < 1 and 0 <= miss < 1")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    sql_type, dtype = (
        ("array<float>", np.float32) if is_float32 else ("array<double>", np.float64)
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast(sql_type)
    )
    vectors = vectors.filter(col("vec_id").isNotNull())
    planes, tables = _choose_lsh_params(vectors.count() / block_rows, threshold, miss)
    hashed = vectors.mapInArrow(
        partial(_assign_lsh_buckets, planes=planes, tables=tables),
        "vec_id long, digest binary, bytes int, vector binary, codes binary, buckets array<int>",
    )
    hashed = checkpoint_step(
        deduplicate_keep_last(hashed.repartition("vec_id"), ["vec_id"], ["digest"])
    )
    by_digest = hashed.filter("bytes > 0").groupBy("digest")
    by_digest = checkpoint_step(
        by_digest.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    distinct = hashed.withColumnRenamed("vec_id", "node").join(
        by_digest.drop("digest"), "node"
    )
    links = _find_similarity_links(
        distinct.drop("digest"), tables, threshold, dtype, block_rows
    )
    components = connected_components(
        links.select("node", "root").toDF("a", "b").distinct()
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = by_digest.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    groups = join_dimension(
        hashed.select("vec_id", "digest"), node_stats, "digest"
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        coalesce("component", "node", "vec_id").alias("component_id"),
    )
    return checkpoint_step(
        groups.withColumn("kept", col("vec_id") == col("component_id"))
    )


class Quantised(NamedTuple):
    """Unit vectors as int8 `codes`, with a scale and a quantisation error norm per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, units: np.ndarray) -> "Quantised":
        scales = (np.abs(units).max(axis=1) / 127).astype(np.float32).astype(np.float64)
        codes = np.rint(units / scales[:, None]).astype(np.int8)
        return cls(
            codes, scales, np.linalg.norm(units - codes * scales[:, None], axis=1)
        )

    def packed(self) -> list[bytes]:
        """Serialise each vector as its float32 scale and error, followed by its int8 codes."""
        headers = np.column_stack([self.scales, self.errors]).astype("<f4")
        return [row.tobytes() for row in np.hstack([headers.view(np.int8), self.codes])]

    @classmethod
    def unpacked(cls, packed: Sequence[bytes]) -> "Quantised":
        rows = np.frombuffer(b"".join(packed), np.int8).reshape(len(packed), -1)
        return cls(rows[:, 8:], *rows[:, :8].copy().view("<f4").T.astype(np.float64))


def find_candidate_pairs(
    vectors: Quantised, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs (left < right) whose cosine may reach the threshold."""
    codes, scales, errors = vectors
    # NumPy has no fast integer matmul, but floats represent these int8 dot products exactly.
    exact_type = np.float32 if codes.shape[1] * 127**2 < 1 << 24 else np.float64
    right_codes = codes[right].astype(exact_type)
    right_scales = scales[right].astype(exact_type)
    min_products = (
        threshold - _COSINE_TOLERANCE - errors - errors.max() * (1 + errors)
    ) / scales
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // max(len(right), 1), 1)
    for start in range(0, len(left), batch_size):
        rows = left[start : start + batch_size]
        right_start = np.searchsorted(right, rows[0], "right")
        products = codes[rows].astype(exact_type) @ right_codes[right_start:].T
        products *= right_scales[right_start:]
        flat_idx = np.flatnonzero(
            products >= min_products[rows, None].astype(exact_type)
        )
        row, column = np.divmod(flat_idx, max(products.shape[1], 1))
        a, b = rows[row], right[right_start + column]
        upper_bound = (
            products.ravel()[flat_idx] * scales[a]
            + errors[a]
            + errors[b] * (1 + errors[a])
        )
        is_candidate = (a < b) & (upper_bound >= threshold - _COSINE_TOLERANCE)
        yield a[is_candidate], b[is_candidate]


def _find_similarity_links(
    vectors: DataFrame, tables: int, threshold: float, dtype: type, block_rows: int
) -> DataFrame:
    """Return checkpointed rows of `node`, a partial `links` count and a connected `root`."""
    row_weight = greatest(lit(1 / block_rows), col("bytes") / _VECTOR_BYTES_PER_BLOCK)
    table_ids = list(range(tables))

    def explode_tables(df: DataFrame, selected_tables: Column) -> DataFrame:
        df = df.withColumn("table", explode(selected_tables))
        return df.withColumn("bucket", get("buckets", col("table")))

    def compare_buckets(
        df: DataFrame, payload: Sequence, compare: Callable, schema: str
    ) -> DataFrame:
        df = df.select(*_BUCKET_KEY, "node", "component", *payload)
        blocks = assign_blocks_by_component(
            df, oversized, _BUCKET_KEY, "node", row_weight
        )
        return compare_in_tiles(
            blocks, _BUCKET_KEY, partial(compare, threshold=threshold), schema
        )

    def process_table_batch(start: int) -> DataFrame:
        df = explode_tables(nodes, lit(table_ids[start : start + _TABLES_PER_BATCH]))
        flagged = compare_buckets(
            df, ["codes"], _find_tile_candidates, "node long, table int"
        )
        candidates = checkpoint_step(
            flagged.groupBy("node").agg(collect_set("table").alias("tables"))
        )
        df = explode_tables(nodes.join(candidates, "node"), col("tables"))
        payload = [
            "vector",
            "copies",
            F.slice("buckets", 1, col("table")).alias("earlier"),
        ]
        link_fn = partial(_find_tile_links, dtype=dtype)
        links = checkpoint_step(
            compare_buckets(df, payload, link_fn, "node long, links long, root long")
        )
        release(candidates)
        return links

    oversized = find_oversized_buckets(
        explode_tables(vectors, lit(table_ids)), _BUCKET_KEY, row_weight
    )
    first_table = assign_blocks(
        explode_tables(vectors, lit([0])), oversized, _BUCKET_KEY, "node"
    )
    cores = checkpoint_step(
        _find_bucket_cores(
            first_table.filter("blocks > 1").drop("codes"), threshold, dtype
        )
    )
    nodes = vectors.join(cores.drop("links"), "node", "left")
    nodes = nodes.withColumn("component", coalesce("root", "node")).drop("root")
    return union_by_name(
        [cores, *map(process_table_batch, table_ids[::_TABLES_PER_BATCH])]
    )


def _find_bucket_cores(
    oversized: DataFrame, threshold: float, dtype: type
) -> DataFrame:
    """Return each oversized bucket's core `node`s, with their in-core `links` count and `root`."""
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def compute_centroid(group: pa.Table) -> pa.Table:
        mean = _units(group["vector"].to_pylist(), dtype).mean(axis=0).astype(dtype)
        return group.select(_BUCKET_KEY)[:1].append_column(
            "vector", pa.array([mean.tobytes()])
        )

    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        pairs = zip(vectors.to_pylist(), centroids.to_pylist())
        return pa.array(
            [np.dot(*_units(pair, dtype)) >= min_cosine for pair in pairs], pa.bool_()
        )

    schema = "table int, bucket int, bytes int, vector binary"
    by_block = oversized.groupBy(*_BUCKET_KEY, "block").applyInArrow(
        compute_centroid, schema
    )
    centroids = checkpoint_step(
        by_block.groupBy(*_BUCKET_KEY).applyInArrow(compute_centroid, schema)
    )
    joined = join_dimension(
        oversized, centroids.withColumnRenamed("vector", "centre"), _BUCKET_KEY, "inner"
    )
    members = joined.filter(arrow_udf(is_in_core, "boolean")("vector", "centre"))
    members = checkpoint_step(members.select(*_BUCKET_KEY, "node", "copies"))
    totals = members.groupBy(*_BUCKET_KEY).agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    links = (col("n") - col("copies")).alias("links")
    return join_dimension(members, totals, _BUCKET_KEY).select("node", links, "root")


def _choose_lsh_params(blocks: float, threshold: float, miss: float) -> tuple[int, int]:
    """Return the number of hyperplanes per hash table and the number of hash tables."""
    planes = min(math.ceil(math.log2(blocks)), 31) if miss and blocks > 1 else 0
    collision_prob = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, (
        math.ceil(math.log(miss) / math.log1p(-collision_prob)) if planes else 1
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale by a power of two to float64 values that are safe to square, preserving cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _decode_matrix(vectors: Sequence[bytes], dtype: type) -> np.ndarray:
    return _rescale_vectors(
        np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), -1)
    )


def _units(vectors: Sequence[bytes], dtype: type) -> np.ndarray:
    """Decode and L2-normalise vectors. Rescaled non-zero vectors have a norm of at least 0.5."""
    matrix = _decode_matrix(vectors, dtype)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _assign_lsh_buckets(
    batches: Iterable[pa.RecordBatch], planes: int, tables: int
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's bytes (empty if invalid), digest, codes and bucket per LSH table."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            flat_values = rows["embedding"].flatten().to_numpy(zero_copy_only=False)
            vectors = flat_values.reshape(len(rows), length)
            valid_mask = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            # Invalid vectors get a placeholder direction, which is never compared.
            directions = np.ones((len(rows), max(length, 1)))
            directions[valid_mask, :length] = _rescale_vectors(vectors[valid_mask])
            units = directions / np.linalg.norm(directions, axis=1, keepdims=True)
            rng = np.random.RandomState(length)
            hash_bits = (
                units @ rng.standard_normal((units.shape[1], tables * planes)) > 0
            )
            buckets = hash_bits.reshape(len(rows) * tables, planes) @ (
                1 << np.arange(planes)
            )
            encoded = [
                vec.tobytes() if valid else b""
                for vec, valid in zip(vectors, valid_mask)
            ]
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * tables
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "digest": [
                        blake2b(vec, digest_size=16).digest() for vec in encoded
                    ],
                    "bytes": pa.array(map(len, encoded), pa.int32()),
                    "vector": pa.array(encoded, pa.binary()),
                    "codes": Quantised.of(units).packed(),
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.astype(np.int32)
                    ),
                }
            )


def _find_tile_candidates(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> pa.Table:
    """Return `node` and `table` for rows whose int8 codes have a candidate match in this tile."""
    vectors = Quantised.unpacked(tile["codes"].to_pylist())
    components = tile["component"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    for a, b in find_candidate_pairs(vectors, left, right, threshold):
        cross_component = components[a] != components[b]
        is_candidate[a[cross_component]] = is_candidate[b[cross_component]] = True
    return tile.select(["node", "table"]).filter(is_candidate)


def _find_tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float, dtype: type
) -> pa.Table:
    """Return each linked `node` with its `links` count and component `root` within this tile."""
    vectors = _decode_matrix(tile["vector"].to_pylist(), dtype)
    norms = np.linalg.norm(vectors, axis=1)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_buckets = pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1)
    prior_groupings = [tile["component"].to_numpy(), *earlier_buckets.T.copy()]
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    batch_size = max(_COMPONENTS_PER_BATCH // vectors.shape[1], 1)
    quantised = Quantised.of(vectors / norms[:, None])
    for left_idx, right_idx in find_candidate_pairs(quantised, left, right, threshold):
        # Count each pair once: in its shared core, or else in the first table where it collides.
        for group_ids in prior_groupings:
            is_new_pair = group_ids[left_idx] != group_ids[right_idx]
            left_idx = left_idx[is_new_pair]
            right_idx = right_idx[is_new_pair]
        for start in range(0, len(left_idx), batch_size):
            a = left_idx[start : start + batch_size]
            b = right_idx[start : start + batch_size]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            a = a[cosines >= threshold]
            b = b[cosines >= threshold]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots = _union_components(roots, a, b)
    linked = links > 0
    return pa.table(
        {"node": nodes[linked], "links": links[linked], "root": nodes[roots[linked]]}
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the pairs' components by hooking and pointer jumping, and return each row's root."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
