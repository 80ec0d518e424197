"""Near-duplicate document detection with b-bit MinHash and locality-sensitive hashing (LSH).

1. Deduplicate documents with identical shingle sets, so exact duplicates only cost a signature.
2. Treat documents that share a band key as candidates. Buckets with the same minimum id (the
   *pivot*) are processed together, so each text is shuffled once per pivot instead of per band.
3. Within a task, prefilter candidates using popcounts on the packed signatures, then verify them
   against the full shingle sets. Emit only edges that merge two components, never all pairs.
4. Split oversized pivot buckets into blocks and compare within each block. Cross-block comparisons
   are then needed only for members outside the largest component, excluding those with too many
   unique shingles to match anything (such as a page that shares only a template).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from tillbook.llm.corpus import select_texts_with_id, checkpoint_step, text_dedup_order
from tillbook.llm.signatures import MinHasher
from tillbook.llm.texts import (
    ASCII_LOWER,
    TokenizedTexts,
    iter_text_chunks,
    build_shingle_sets,
)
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

_SHINGLES_PER_BLOCK = 500_000

# Roughly 1 in N of a block's members is a bridge, replicated to every block of its pivot.
_BRIDGE_RARITY = 32


@keeps_only_its_result
def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased word shingle sets
    is at least `threshold`. `component_id` is the minimum id in the connected component. Pairs
    below the threshold are never linked; `MinHasher` bounds the false negative probability.
    `block_rows` limits task size and does not affect the result.

    A text shorter than `shingle_words` words forms a single shingle. Null or blank texts have no
    shingles and are never linked. Texts are not truncated. Rows with a null id are dropped, and
    rows with the same id count as one document (see `corpus.text_dedup_order`). Other columns are
    ignored. Empty input produces empty output.
    """
    hasher = MinHasher(threshold)
    texts = select_texts_with_id(documents).withColumn("rank", text_dedup_order())
    signatures = texts.mapInArrow(
        partial(_compute_signatures, hasher=hasher, shingle_words=shingle_words),
        "doc_id long, rank long, n_shingles long, digest binary, "
        "keys array<long>, signature binary",
    )
    signatures = checkpoint_step(
        deduplicate_keep_last(signatures.repartition("doc_id"), ["doc_id"], ["rank"])
    )
    representatives = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    representatives = checkpoint_step(representatives)

    distinct = signatures.join(
        representatives.select(col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    candidates = _pivots_by_document(distinct).join(
        signatures.drop("digest", "keys"), "doc_id"
    )
    candidates = checkpoint_step(
        candidates.join(texts, ["doc_id", "rank"]).drop("rank")
    )
    components = _find_components(candidates, hasher, shingle_words, block_rows)

    nodes = join_dimension(
        signatures.select("doc_id", "n_shingles", "digest"), representatives, "digest"
    )
    component_id = coalesce("component", "node", "doc_id").alias("component_id")
    groups = join_dimension(nodes, components, "node").select(
        "doc_id", "n_shingles", component_id
    )
    return checkpoint_step(
        groups.withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns."""
    kept_ids = (
        near_duplicate_groups(documents, shingle_words, threshold)
        .filter("kept")
        .select("doc_id")
    )
    rows = documents.select(
        "doc_id", text_dedup_order().alias("rank"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("rank")))
    ranked = rows.join(kept_ids, "doc_id", "left_semi").withColumn("place", row_number)
    return ranked.filter("place = 1").select("row.*")


def _shingle_texts(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, ASCII_LOWER)
    return build_shingle_sets(words.hashes(), words.counts, shingle_words)


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], hasher: MinHasher, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            shingles, sizes = _shingle_texts(texts, shingle_words)
            band_keys, signatures = hasher.sign(shingles, sizes)
            shingle_sets = (
                shingles[start:end]
                for start, end in pairwise(sizes_to_offsets(sizes).tolist())
            )
            key_offsets = np.arange(len(texts) + 1, dtype=np.int32) * hasher.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "rank": batch["rank"][rows],
                    "n_shingles": sizes,
                    "digest": [
                        blake2b(shingle_set, digest_size=16).digest()
                        for shingle_set in shingle_sets
                    ],
                    "keys": pa.ListArray.from_arrays(key_offsets, band_keys.ravel()),
                    "signature": [signature.tobytes() for signature in signatures],
                }
            )


def _pivots_by_document(signatures: DataFrame) -> DataFrame:
    """Return the `pivots` of each candidate document, with a `bands` bitmask for each pivot."""
    band_keys = signatures.select("doc_id", posexplode("keys").alias("band", "key"))
    buckets = band_keys.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    collisions = join_dimension(
        band_keys, buckets.filter("n > 1"), "key", "inner"
    ).repartition("doc_id")
    band_mask = bit_or(expr("shiftleft(1L, band)")).alias("bands")
    pivots = collect_list(struct("pivot", "bands")).alias("pivots")
    return (
        collisions.groupBy("doc_id", "pivot")
        .agg(band_mask)
        .groupBy("doc_id")
        .agg(pivots)
    )


def _find_components(
    candidates: DataFrame, hasher: MinHasher, shingle_words: int, block_rows: int
) -> DataFrame:
    """Return the connected `component` of every `node` with at least one edge."""
    row_load = greatest(lit(1 / block_rows), col("n_shingles") / _SHINGLES_PER_BLOCK)
    compare_tile = partial(_find_tile_links, hasher=hasher, shingle_words=shingle_words)

    def explode_pivots(documents: DataFrame) -> DataFrame:
        return documents.select("*", inline("pivots")).drop("pivots")

    def find_edges(df: DataFrame) -> DataFrame:
        return compare_in_tiles(df, ["pivot"], compare_tile, "a long, b long")

    oversized = find_oversized_buckets(explode_pivots(candidates), ["pivot"], row_load)
    blocked = assign_blocks(explode_pivots(candidates), oversized, ["pivot"], "doc_id")
    # Replicate bridge documents to every block to connect components across blocks.
    is_bridge = pmod(xxhash64("doc_id", "pivot"), col("blocks") * _BRIDGE_RARITY) == 0
    all_blocks = sequence(lit(0), col("blocks") - 1)
    target_blocks = when(is_bridge, all_blocks).otherwise(array("block"))
    blocked = blocked.withColumn("block", explode(target_blocks))
    blocked = blocked.withColumns(
        {"component": col("doc_id"), "partners": array("block")}
    )
    components = connected_components(find_edges(blocked))
    if oversized.isEmpty():
        return components

    skewed_ids = join_dimension(
        explode_pivots(candidates), oversized, "pivot", "left_semi"
    ).select("doc_id")
    skewed_docs = _drop_isolated_documents(
        candidates.join(skewed_ids, "doc_id", "left_semi"), hasher, shingle_words
    )
    skewed_docs = skewed_docs.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    skewed_docs = checkpoint_step(
        skewed_docs.withColumn("component", coalesce("component", "doc_id"))
    )
    unresolved = join_dimension(
        explode_pivots(skewed_docs), oversized, "pivot", "left_semi"
    )
    cross_block_edges = find_edges(
        assign_blocks_by_component(unresolved, oversized, ["pivot"], "doc_id", row_load)
    )
    components = connected_components(
        union_by_name([components.toDF("a", "b"), cross_block_edges])
    )
    release(skewed_docs)
    return components


def _drop_isolated_documents(
    documents: DataFrame, hasher: MinHasher, shingle_words: int
) -> DataFrame:
    """Drop documents that share too few shingles with all others combined to meet the threshold."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                shingles, sizes = _shingle_texts(texts, shingle_words)
                doc_ids = batch["doc_id"][rows].take(segment_ids(sizes))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "shingle": shingles.view(np.int64)}
                )

    shingles = documents.select("doc_id", "text").mapInArrow(
        explode_shingles, "doc_id long, shingle long"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(F.min("doc_id"), count("*"))
    unique_counts = (
        doc_frequencies.toDF("shingle", "doc_id", "n")
        .filter("n = 1")
        .groupBy("doc_id")
        .count()
    )
    numerator, denominator = hasher.threshold.as_integer_ratio()
    n_shared = col("n_shingles") - zeroifnull("count")
    with_counts = documents.join(unique_counts, "doc_id", "left")
    return with_counts.filter(
        n_shared * denominator >= col("n_shingles") * numerator
    ).drop("count")


def _find_tile_links(
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    hasher: MinHasher,
    shingle_words: int,
) -> pa.Table:
    """Return edges from each `component` in a tile to the minimum component id it merges with."""
    initial_labels = tile["component"].to_numpy()
    band_masks = tile["bands"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint64)
    signatures = signatures.reshape(len(tile), -1)
    labels, shingle_sets = initial_labels.copy(), None
    for row in left:
        candidates = right[right > row]
        candidates = candidates[
            (labels[candidates] != labels[row])
            & (band_masks[candidates] & band_masks[row] != 0)
        ]
        candidates = candidates[
            hasher.estimate(signatures[row], signatures[candidates]) >= hasher.cutoff
        ]
        if len(candidates):
            shingle_sets = shingle_sets or _ShingleSets(tile["text"], shingle_words)
            merged_labels = labels[
                np.append(shingle_sets.similar_to(row, candidates, hasher), row)
            ]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    _, first_rows = np.unique(initial_labels, return_index=True)
    changed_rows = first_rows[labels[first_rows] != initial_labels[first_rows]]
    return pa.table({"a": initial_labels[changed_rows], "b": labels[changed_rows]})


class _ShingleSets:
    """Shingle sets for a tile. Shingles unique to one text are counted but not stored."""

    def __init__(self, texts: pa.ChunkedArray, shingle_words: int):
        shingled_chunks = [
            _shingle_texts(chunk, shingle_words) for _, chunk in iter_text_chunks(texts)
        ]
        shingles, self.sizes = map(np.concatenate, zip(*shingled_chunks))
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        doc_frequencies = np.bincount(shingle_ids)
        is_shared = doc_frequencies[shingle_ids] > 1
        self.shared = shingle_ids[is_shared]
        self.offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(self.sizes)]
        self.counts = np.diff(self.offsets)
        self.marked_by = np.full(len(doc_frequencies), -1, np.int32)

    def similar_to(
        self, row: int, candidates: np.ndarray, hasher: MinHasher
    ) -> np.ndarray:
        max_overlap = np.minimum(self.counts[candidates], self.counts[row])
        candidates = candidates[
            hasher.is_similar(max_overlap, self.sizes[candidates] + self.sizes[row])
        ]
        self.marked_by[self.shared[self.offsets[row] : self.offsets[row + 1]]] = row
        candidate_shingles = self.shared[
            concat_ranges(self.offsets[candidates], self.counts[candidates])
        ]
        starts = sizes_to_offsets(self.counts[candidates])[:-1]
        overlap = np.add.reduceat(
            self.marked_by[candidate_shingles] == row, starts, dtype=np.int64
        )
        return candidates[
            hasher.is_similar(overlap, self.sizes[candidates] + self.sizes[row])
        ]
