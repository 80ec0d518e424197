"""Convert texts to NumPy arrays of bytes, words and shingles, in chunks of a few hundred KB."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    find_equal_runs,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    rolling_hashes,
)

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) chunks of about `chunk_bytes`, treating nulls as empty.

    Texts are never split, so task memory scales with the chunk size or the longest text.
    """
    column = column.cast(pa.large_binary())
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for start, count in zip(
        *find_equal_runs(sizes_to_offsets(sizes + 1)[:-1] // chunk_bytes)
    ):
        rows = slice(start, start + count)
        yield rows, [text or b"" for text in column[rows].to_pylist()]


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group in a batch sorted by the integer columns `keys`."""
    return np.flatnonzero(
        np.logical_or.reduce([run_start_mask(batch[key].to_numpy()) for key in keys])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    size_fn: Callable[[pa.RecordBatch], pa.Array],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `keys` into chunks, keeping each group in one chunk.

    `size_fn` returns the size of each row in bytes. A chunk holds about `CHUNK_BYTES`, excluding
    its last group.
    """
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        starts = find_group_starts(rows, keys)
        boundaries = starts[
            run_start_mask(
                sizes_to_offsets(size_fn(rows).to_numpy())[starts] // CHUNK_BYTES
            )
        ]
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        remainder = [rows[start:] for start in boundaries[-1:]]
    yield from remainder


def pack_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return one buffer with a space around each text, plus the texts' start offsets and sizes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return (
        b" ".join([b"", *texts, b" " * 8]),
        sizes_to_offsets(sizes + 1)[:-1] + 1,
        sizes,
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    `translation_table` is applied first, as in `bytes.translate`. `starts` and `ends` are word
    offsets into `data`, where text `i` begins at `text_starts[i]`. The words of text `i` have
    indices `offsets[i]` to `offsets[i + 1]`, end exclusive.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes | None = None):
        data, self.text_starts, _ = pack_texts(texts)
        self.data = data.translate(translation_table) if translation_table else data
        codes = np.frombuffer(self.data, np.uint8)
        is_whitespace = (codes == 32) | ((codes >= 9) & (codes <= 13))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.append(
            np.searchsorted(self.starts, self.text_starts), len(self.starts)
        )
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64_view(self.data)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = blocks[starts] & _PREFIX_MASKS[np.minimum(remaining, 8)]
            return mix64(content + remaining.view(np.uint64) * GOLDEN_GAMMA)

        sizes = self.ends - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, sizes[word_idx] - byte_offsets
            ),
        )
        return hashes


def sort_and_flag_distinct(values: np.ndarray, segment_sizes: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of each value's first occurrence per segment."""
    offsets = sizes_to_offsets(segment_sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[:-1][segment_sizes > 0]] = True
    return is_first


def build_shingle_sets(
    word_hashes: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text.

    Takes the hashes of all words and the number of words per text. A text with fewer than
    `shingle_size` words has a single shingle of all its words, and a text with no words has none.
    """
    starts = sizes_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = rolling_hashes(padded, shingle_size)[
        concat_ranges(starts[:-1], shingle_counts)
    ]
    is_first = sort_and_flag_distinct(shingles, shingle_counts)
    duplicate_counts = np.bincount(
        segment_ids(shingle_counts)[~is_first], minlength=len(word_counts)
    )
    return shingles[is_first], shingle_counts - duplicate_counts
