"""Cross-document deduplication of long word sequences using De Bruijn graph compaction.

Every window of k words is an edge from its first k - 1 words to its last k - 1 words, so a text is
a walk through the graph. A node is a *junction* if it has multiple distinct incoming or outgoing
edges, counting the start or end of a walk as an edge. The graph does not branch between junctions,
so every walk that enters such a path follows it to its end (Minkin et al., Bioinformatics 2017).
A single join of the walks with the junctions therefore compacts all paths, regardless of length.

Nodes are identified by hash. A collision only adds an extra split to a path: each path's words are
read back by position and must have the same SHA-256 as the words at its source.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count

from tillbook.llm.arrays import segment_ids, concat_ranges, rolling_hashes
from tillbook.llm.corpus import checkpoint_step
from tillbook.llm.repeats import (
    WORDS,
    Corpus,
    AnchoredWindows,
    remove_windows,
    find_candidate_segments,
)
from tillbook.llm.texts import TokenizedTexts, iter_text_chunks
from tillbook.operators.joins import join_dimension
from tillbook.sources.scratch import release


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, the merged `removed` spans (word positions, end exclusive) and the
    remaining `text`, joined with single spaces. Words are split on ASCII whitespace and compared
    without normalization. Windows are matched against the original input, and repeats within a
    document are kept.

    Null or empty text has no words, and nothing is removed from text shorter than the window.
    Texts are never truncated. Rows with a null id are dropped, and rows with the same id count as
    one document (see `corpus.text_dedup_order`). Other columns are ignored. Empty input produces
    empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    windows = AnchoredWindows(WORDS, window, anchor_length=(2 * window + 4) // 5)
    corpus = Corpus.of(documents)
    segments = find_candidate_segments(corpus, windows, within_documents=False)
    paths = checkpoint_step(compact_paths(segments, window))
    release(segments)
    sources = paths.groupBy("words").agg(
        F.min("doc_id").alias("source"), count("*").alias("n")
    )
    repeats = join_dimension(paths, sources.filter("n > 1"), "words", "inner").filter(
        "doc_id > source"
    )
    return remove_windows(corpus, repeats, WORDS, window).select(
        "doc_id",
        col("size").alias("n_words"),
        "removed",
        col("kept").cast("string").alias("text"),
    )


def compact_paths(segments: DataFrame, k: int) -> DataFrame:
    """Split segments (`doc_id`, `start`, `content`) into non-branching De Bruijn graph paths.

    Each row is one traversal of a path. Its edges start at word positions [`start`, `end`) in
    `doc_id`, and `words` is the SHA-256 of the words it covers.
    """
    visits = segments.mapInArrow(
        lambda batches: _emit_node_visits(batches, k),
        "node long, edge_in long, edge_out long, doc_id long, start long, step long",
    )
    is_junction = (F.min("edge_in") != F.max("edge_in")) | (
        F.min("edge_out") != F.max("edge_out")
    )
    junctions = (
        visits.groupBy("node").agg(is_junction.alias("branches")).filter("branches")
    )
    junction_visits = join_dimension(visits, junctions, "node", "left_semi")
    splits = junction_visits.groupBy("doc_id", "start").agg(
        collect_list("step").alias("cuts")
    )
    return segments.join(splits, ["doc_id", "start"], "left").mapInArrow(
        lambda batches: _extract_paths(batches, k),
        "doc_id long, start long, end long, words binary",
    )


def _emit_node_visits(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node visit. Edges are labelled by the added word's hash, or 0 if absent."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["content"]):
            words = TokenizedTexts(texts)
            hashes = words.hashes()
            n_nodes = words.counts - k + 2
            walk_ids = segment_ids(n_nodes)
            pos = concat_ranges(words.offsets[:-1], n_nodes)
            step = pos - words.offsets[walk_ids]
            edge_labels = np.append(hashes.view(np.int64) | 1, 0)
            yield pa.record_batch(
                {
                    "node": rolling_hashes(hashes, k - 1).view(np.int64)[pos],
                    "edge_in": np.where(step > 0, edge_labels[pos - 1], 0),
                    "edge_out": np.where(
                        step < n_nodes[walk_ids] - 1, edge_labels[pos + k - 1], 0
                    ),
                    "doc_id": batch["doc_id"][rows].take(walk_ids),
                    "start": batch["start"][rows].take(walk_ids),
                    "step": step,
                }
            )


def _extract_paths(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["content"]):
            paths = []
            metadata = (
                batch[name][rows].to_pylist() for name in ("doc_id", "start", "cuts")
            )
            for text, doc_id, start, splits in zip(texts, *metadata):
                words = text.split()
                for first, last in pairwise(
                    sorted({0, *(splits or ()), len(words) - k + 1})
                ):
                    digest = sha256(b" ".join(words[first : last + k - 1])).digest()
                    paths.append((doc_id, start + first, start + last, digest))
            columns = list(map(pa.array, zip(*paths)))
            yield pa.record_batch(columns, ["doc_id", "start", "end", "words"])
