"""Candidate selection and span removal for deduplicating windows of words or bytes.

Nearly all windows in a corpus are unique, and shuffling them all would move many times the corpus
size. Instead, each window gets an *anchor* (minimizer): the minimum hash of its shorter substrings
(winnowing; Schleimer et al., SIGMOD 2003). Identical windows have the same anchor, and adjacent
windows usually share one. Only anchors are shuffled, and a window whose anchor occurs nowhere else
is guaranteed to be unique. The remaining *candidate segments* go on to exact deduplication.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    lit,
    max_by,
    octet_length,
    sha2,
    sort_array,
    unhex,
)

from tillbook.llm.arrays import find_equal_runs, mix64, rolling_hashes, rolling_min
from tillbook.llm.corpus import (
    select_texts_with_id,
    checkpoint_step,
    get_shuffle_partitions,
    text_dedup_order,
)
from tillbook.llm.texts import (
    TokenizedTexts,
    iter_text_chunks,
    sliding_uint64_view,
    pack_texts,
)
from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import deduplicate_keep_last
from tillbook.sources.scratch import release

# Bytes of input text per bucket. Each bucket's anchors are processed by a single task.
_BUCKET_BYTES = 8 << 20

_RUN_DTYPE = np.dtype(
    [("anchor", "u8"), ("doc_id", "i8"), ("start", "i4"), ("size", "i4")]
)


class TextUnit(NamedTuple):
    """The tokenization unit of a text, such as words or bytes.

    `grams(texts, length)` concatenates the texts and returns the hash of the `length`-token n-gram
    at each position, the start offset of each text, and the token count of each text.
    """

    split: Callable[[bytes], Sequence]
    separator: bytes
    grams: Callable[[list[bytes], int], tuple[np.ndarray, np.ndarray, np.ndarray]]

    def join(self, tokens: Sequence) -> bytes:
        return tokens if isinstance(tokens, bytes) else self.separator.join(tokens)


def _hash_word_ngrams(texts: list[bytes], length: int):
    words = TokenizedTexts(texts)
    return rolling_hashes(words.hashes(), length), words.offsets[:-1], words.counts


def _hash_byte_ngrams(texts: list[bytes], length: int):
    data, starts, sizes = pack_texts(texts)
    if length >= 8:
        return (
            rolling_hashes(sliding_uint64_view(data).copy(), length, covered=8),
            starts,
            sizes,
        )
    return (
        rolling_hashes(np.frombuffer(data, np.uint8).astype(np.uint64), length),
        starts,
        sizes,
    )


WORDS = TextUnit(bytes.split, b" ", _hash_word_ngrams)
BYTES = TextUnit(bytes, b"", _hash_byte_ngrams)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. In `periodic` runs the anchor repeats."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class AnchoredWindows:
    """Sliding windows of `length` tokens, anchored by n-grams of `anchor_length` tokens."""

    unit: TextUnit
    length: int
    anchor_length: int

    def anchor_runs(self, texts: list[bytes]) -> AnchorRuns:
        hashes, starts, sizes = self.unit.grams(texts, self.anchor_length)
        anchors = rolling_min(hashes, self.length - self.anchor_length + 1)
        n_windows = sizes - self.length + 1
        is_boundary = np.zeros(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[starts[n_windows > 0]] = is_boundary[
            (starts + n_windows)[n_windows > 0]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        # An anchor repeats if it slides out of the window but the next window still has it.
        repeat_positions = np.flatnonzero(
            (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
        )
        periodic = np.diff(np.searchsorted(repeat_positions, boundaries)) > 0
        text_indices = np.searchsorted(starts, boundaries[:-1], "right") - 1
        run_starts = boundaries[:-1] - starts[text_indices]
        in_bounds = (text_indices >= 0) & (run_starts < n_windows[text_indices])
        columns = (
            text_indices,
            run_starts,
            np.diff(boundaries),
            anchors[boundaries[:-1]],
            periodic,
        )
        return AnchorRuns(*(column[in_bounds] for column in columns))


class Corpus(NamedTuple):
    """A corpus whose `rows` hold one `text` per `doc_id`, totalling at most `size` bytes.

    `is_copy` flags exact duplicates of a document with a smaller id. Rows are partitioned by id so
    that all joins in a step reuse a single shuffle.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Flag exact duplicates once for all steps, using digests computed before any shuffle."""
        texts = select_texts_with_id(documents)
        digests = texts.select(
            "doc_id",
            text_dedup_order().alias("rank"),
            unhex(sha2("text", 256)).alias("digest"),
            octet_length("text").alias("size"),
        )
        all_digests = checkpoint_step(digests)
        digests = deduplicate_keep_last(all_digests, ["doc_id"], ["rank"])
        groups = digests.groupBy("digest")
        groups = groups.agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        ).filter("n > 1")
        duplicates = join_dimension(digests, groups, "digest", "inner").filter(
            "doc_id > first"
        )
        duplicates = checkpoint_step(
            duplicates.select("doc_id", lit(True).alias("is_copy"))
        )
        total_bytes = all_digests.agg(F.sum("size")).first()[0] or 0
        release(all_digests)
        by_id = texts.repartition("doc_id").groupBy("doc_id")
        rows = by_id.agg(max_by("text", text_dedup_order()).alias("text")).join(
            duplicates, "doc_id", "left"
        )
        return cls(rows.withColumn("is_copy", col("is_copy").isNotNull()), total_bytes)


def find_candidate_segments(
    corpus: Corpus, windows: AnchoredWindows, within_documents: bool
) -> DataFrame:
    """Return checkpointed segments (`doc_id`, `start`, `content`) covering all repeated windows.

    Repeats within a document count only if `within_documents` is set. Exact duplicates of an
    earlier document are excluded, because `remove_windows` handles them via `is_copy`.
    """
    buckets = corpus.size // _BUCKET_BYTES + 1

    def partition_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _partition_runs_by_anchor(
                batch, windows, buckets, within_documents
            )

    def find_shared_runs(bucket: pa.Table) -> pa.Table:
        return _find_shared_runs(bucket, within_documents)

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extract_segments(batch, windows)

    unique_docs = corpus.rows.filter("NOT is_copy").drop("is_copy")
    # Sort so that a retried task builds the same batches and produces the same output.
    sorted_docs = unique_docs.sortWithinPartitions("doc_id")
    bucketed = sorted_docs.mapInArrow(
        partition_runs, "bucket int, is_shared boolean, runs binary"
    )
    # Buckets are equally sized, so round-robin assignment avoids the skew of hash partitioning.
    bucketed = bucketed.repartitionById(
        get_shuffle_partitions(bucketed.sparkSession), "bucket"
    )
    shared = bucketed.groupBy("bucket").applyInArrow(
        find_shared_runs, "doc_id long, start int, end int"
    )
    annotated = unique_docs.join(_collect_boundaries_by_document(shared), "doc_id")
    return checkpoint_step(
        annotated.mapInArrow(
            extract_segments, "doc_id long, start long, content binary"
        )
    )


def remove_windows(
    corpus: Corpus, ranges: DataFrame, unit: TextUnit, length: int
) -> DataFrame:
    """Return each document's `size`, merged `removed` spans and remaining bytes (`kept`).

    A window is removed if it starts in an odd number of the `ranges` (`doc_id`, `start`, `end`),
    or if its document is an exact duplicate of one with a smaller id.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove_spans(text: bytes, boundaries: list[int] | None, is_copy: bool):
        tokens = unit.split(text)
        if is_copy:
            boundaries = [0, len(tokens) - length + 1]
        spans = _merge_spans(boundaries or [], length - 1)
        bounds = [0, *(boundary for span in spans for boundary in span), len(tokens)]
        gaps = (
            tokens[start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
            if start < end
        )
        return len(tokens), spans, unit.separator.join(map(unit.join, gaps))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], 1 << 20):
                metadata = (
                    batch[name][rows].to_pylist() for name in ("edges", "is_copy")
                )
                sizes, spans, kept_texts = zip(*map(remove_spans, texts, *metadata))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "size": pa.array(sizes, pa.int64()),
                        "removed": pa.array(spans, spans_type),
                        "kept": pa.array(kept_texts, pa.binary()),
                    }
                )

    annotated = corpus.rows.join(
        _collect_boundaries_by_document(ranges), "doc_id", "left"
    )
    return annotated.mapInArrow(
        process_batches,
        "doc_id long, size long, removed array<struct<start:long,end:long>>, kept binary",
    )


def _collect_boundaries_by_document(ranges: DataFrame) -> DataFrame:
    boundaries = sort_array(flatten(collect_list(array("start", "end"))))
    return ranges.repartition("doc_id").groupBy("doc_id").agg(boundaries.alias("edges"))


def _merge_spans(boundaries: Sequence[int], extend_by: int) -> list[tuple[int, int]]:
    """Pair sorted boundaries into spans, extend each end by `extend_by`, and merge the spans."""
    spans: list[tuple[int, int]] = []
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        if start < end:
            merged_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((merged_start, end + extend_by))
    return spans


def _group_by_anchor(
    runs: np.ndarray, within_documents: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of runs that share an anchor, and one representative run index per anchor."""
    order = np.argsort(runs["anchor"])
    starts, sizes = find_equal_runs(runs["anchor"][order])
    locations = order if within_documents else runs["doc_id"][order]
    has_repeats = np.logical_or.reduceat(
        locations != np.repeat(locations[starts], sizes), starts
    )
    shared = np.empty(len(runs), bool)
    shared[order] = np.repeat(has_repeats, sizes)
    return shared, order[starts]


def _partition_runs_by_anchor(
    batch: pa.RecordBatch,
    windows: AnchoredWindows,
    buckets: int,
    within_documents: bool,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition a batch's runs and serialize them by bucket.

    Runs already known to be shared within the batch need no check in their anchor's bucket. They
    are partitioned by document instead, and one zero-length sentinel run represents them in the
    anchor's bucket. This limits skew: a bucket receives each anchor from only one document per
    batch, however frequent the anchor is.
    """
    doc_ids = batch["doc_id"].to_numpy()
    run_chunks = [np.empty(0, _RUN_DTYPE)]
    periodic = [np.empty(0, bool)]
    for rows, texts in iter_text_chunks(batch["text"]):
        chunk = windows.anchor_runs(texts)
        columns = chunk.anchor, doc_ids[rows][chunk.text], chunk.start, chunk.size
        run_chunks.append(np.rec.fromarrays(columns, dtype=_RUN_DTYPE))
        periodic.append(chunk.periodic & within_documents)
    runs = np.concatenate(run_chunks)
    shared, representatives = _group_by_anchor(runs, within_documents)
    shared |= np.concatenate(periodic)
    sentinels = runs.take(representatives[shared[representatives]])
    sentinels["size"] = 0
    unresolved = np.concatenate([runs[~shared], sentinels])
    for is_shared, subset, key in (
        (False, unresolved, "anchor"),
        (True, runs[shared], "doc_id"),
    ):
        bucket = (mix64(subset[key].astype(np.uint64)) % np.uint64(buckets)).astype(
            np.int32
        )
        order = np.argsort(bucket)
        starts, _ = find_equal_runs(bucket[order])
        offsets = (np.append(starts, len(subset)) * _RUN_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(subset.take(order).tobytes()),
        ]
        yield pa.record_batch(
            {
                "bucket": bucket[order[starts]],
                "is_shared": np.full(len(starts), is_shared),
                "runs": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            }
        )


def _find_shared_runs(bucket: pa.Table, within_documents: bool) -> pa.Table:
    is_shared = bucket["is_shared"].to_numpy()
    known_shared, unresolved = (
        np.frombuffer(b"".join(bucket["runs"].filter(mask).to_pylist()), _RUN_DTYPE)
        for mask in (is_shared, ~is_shared)
    )
    shared, _ = _group_by_anchor(unresolved, within_documents)
    runs = np.concatenate([known_shared, unresolved[shared & (unresolved["size"] > 0)]])
    return pa.table(
        {
            "doc_id": runs["doc_id"],
            "start": runs["start"],
            "end": runs["start"] + runs["size"],
        }
    )


def _extract_segments(
    batch: pa.RecordBatch, windows: AnchoredWindows
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batch["text"], 1 << 20):
        segments = []
        metadata = zip(
            batch["doc_id"][rows].to_pylist(), batch["edges"][rows].to_pylist()
        )
        for text, (doc_id, boundaries) in zip(texts, metadata):
            tokens = windows.unit.split(text)
            for start, end in _merge_spans(boundaries, 0):
                content = windows.unit.join(tokens[start : end + windows.length - 1])
                segments.append((doc_id, start, content))
        yield pa.record_batch(
            list(map(pa.array, zip(*segments))), ["doc_id", "start", "content"]
        )
