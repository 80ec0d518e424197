"""Exact substring deduplication using run-length indexes over bounded shards.

No executor holds an index of the whole corpus. Instead, candidate text is split into short
*pieces* whose windows all share one anchor (see `repeats`), and the pieces are partitioned by
anchor. All occurrences of a window then land in the same highly repetitive shard, whose index finds
the first occurrence.

A line shared by many documents creates a skewed anchor, with too many distinct pieces for one
shard. Those pieces are split again using longer anchors, up to the full window, so shard size does
not grow with the corpus.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from tillbook.llm.arrays import segment_ids, concat_ranges, find_true_runs
from tillbook.llm.corpus import checkpoint_step
from tillbook.llm.repeats import (
    BYTES,
    Corpus,
    AnchoredWindows,
    remove_windows,
    find_candidate_segments,
)
from tillbook.llm.run_length_index import RunLengthIndex
from tillbook.llm.texts import iter_text_chunks, rebatch_by_group
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name
from tillbook.sources.scratch import release

# Periodic text has the same anchor throughout, so cap the number of windows in a piece.
_WINDOWS_PER_PIECE = 128


def remove_repeated_bytes(
    documents: DataFrame, length: int = 100, pieces_per_anchor: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Substrings may overlap, never span documents, and are matched against the original
    input. Returns `doc_id`, `n_bytes`, the maximal `removed` spans (UTF-8 byte offsets, end
    exclusive) and the `kept` bytes, which may end mid-character. `pieces_per_anchor` bounds the
    shard size and does not affect the result.

    Null or empty texts have zero bytes, and texts shorter than `length` are unchanged. Long texts
    are never truncated. Rows with a null id are dropped, and rows with the same id count as one
    document (see `corpus.text_dedup_order`). Other columns are ignored. Empty input produces empty
    output.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    anchor_lengths = sorted({(length + 2) // 3, (5 * length + 5) // 6, length})
    levels = [
        AnchoredWindows(BYTES, length, anchor_length)
        for anchor_length in anchor_lengths
    ]
    corpus = Corpus.of(documents)
    segments = find_candidate_segments(corpus, levels[0], within_documents=True)

    pending = segments
    pieces_by_level = []
    checkpoints = []
    for windows in levels[:-1]:
        pieces = checkpoint_step(_deduplicate_pieces(pending, windows))
        anchor_counts = pieces.groupBy("anchor").count()
        skewed_anchors = checkpoint_step(
            anchor_counts.filter(col("count") > pieces_per_anchor)
        )
        checkpoints += [pieces, skewed_anchors]
        pieces_by_level.append(
            join_dimension(pieces, skewed_anchors, "anchor", "left_anti")
        )
        if skewed_anchors.isEmpty():
            break
        pending = join_dimension(
            pieces, skewed_anchors, "anchor", "left_semi"
        ).repartition("doc_id", "start")
    else:
        pieces_by_level.append(_deduplicate_pieces(pending, levels[-1]))

    shards = (
        union_by_name(pieces_by_level)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
    )
    first_occurrences = shards.mapInArrow(
        lambda batches: (
            _find_first_occurrences(shard, length)
            for shard in _rebatch_by_anchor(batches)
        ),
        "doc_id long, start long, end long",
    )
    last_window_start = col("start") + octet_length("content") - length
    candidate_ranges = segments.select(
        "doc_id", "start", (last_window_start + 1).alias("end")
    )
    # First occurrences are covered by two ranges and are kept; other candidates are covered by one.
    window_ranges = checkpoint_step(
        union_by_name([candidate_ranges, first_occurrences])
    )
    release(segments, *checkpoints)
    return remove_windows(corpus, window_ranges, BYTES, length).withColumnRenamed(
        "size", "n_bytes"
    )


def _deduplicate_pieces(segments: DataFrame, windows: AnchoredWindows) -> DataFrame:
    """Split segments into pieces and return the earliest occurrence of each, with its `anchor`."""

    def split_into_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["content"]):
                runs = windows.anchor_runs(texts)
                piece_counts = -(-runs.size // _WINDOWS_PER_PIECE)
                run_idx = segment_ids(piece_counts)
                starts = runs.start[run_idx] + _WINDOWS_PER_PIECE * concat_ranges(
                    np.zeros_like(piece_counts), piece_counts
                )
                ends = np.minimum(
                    starts + _WINDOWS_PER_PIECE, (runs.start + runs.size)[run_idx]
                )
                text_idx = runs.text[run_idx]
                spans = zip(
                    text_idx.tolist(),
                    starts.tolist(),
                    (ends + windows.length - 1).tolist(),
                )
                yield pa.record_batch(
                    {
                        "anchor": runs.anchor[run_idx].view(np.int64),
                        "content": pa.array(
                            [texts[i][start:end] for i, start, end in spans],
                            pa.binary(),
                        ),
                        "doc_id": batch["doc_id"][rows].take(text_idx),
                        "start": batch["start"][rows].to_numpy()[text_idx] + starts,
                    }
                )

    pieces = segments.mapInArrow(
        split_into_pieces, "anchor long, content binary, doc_id long, start long"
    )
    earliest = F.min(struct("doc_id", "start")).alias("place")
    return (
        pieces.groupBy("anchor", "content")
        .agg(earliest)
        .select("anchor", "content", "place.*")
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by anchor into small shards, keeping each anchor in one shard."""
    return rebatch_by_group(
        batches, ["anchor"], lambda pieces: pc.binary_length(pieces["content"])
    )


def _find_first_occurrences(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    index = RunLengthIndex(shard["content"].to_pylist())
    starts, ends = find_true_runs(index.first_occurrences(length))
    piece_idx = np.searchsorted(index.starts, starts, "right") - 1
    shift = shard["start"].to_numpy()[piece_idx] - index.starts[piece_idx]
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(piece_idx),
            "start": starts + shift,
            "end": ends + shift,
        }
    )
