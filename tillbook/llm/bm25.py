"""A BM25 inverted index with block-max WAND search (Ding and Suel, SIGIR 2011).

All posting lists are split into blocks at the same entry ids, and each block stores its maximum
weight. A query skips blocks where its terms' maxima sum to less than the threshold, and traverses
the rest with WAND cursors. The threshold is fixed, so numpy can vectorize the search across queries.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tillbook.llm.arrays import find_equal_runs, segment_ids, concat_ranges

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

_ENTRIES_PER_BLOCK = 8

# Maximum number of (query, block) pairs processed per batch.
_LANES = 1 << 15

# Tolerance for upper-bound comparisons, so that floating-point error never prunes a hit.
_SCORE_TOLERANCE = 1e-4


class Bm25Index:
    """An inverted index over entries, each a non-empty array of word hashes.

    Scores are the BM25 score of a query's distinct terms, normalized by the entry's score against
    itself. A query that contains all of the entry's words scores 1.
    """

    def __init__(self, entries: Sequence[np.ndarray], k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(entry) for entry in entries])
        self.vocabulary, term_ids = np.unique(
            np.concatenate(entries), return_inverse=True
        )
        self.n_blocks = len(entries) // _ENTRIES_PER_BLOCK + 1
        self.stride = self.n_blocks * _ENTRIES_PER_BLOCK
        # Encode each posting as one integer, so that all posting lists form a single sorted array.
        self.postings, term_freqs = np.unique(
            term_ids * self.stride + segment_ids(lengths), return_counts=True
        )
        posting_terms, self.entry = np.divmod(self.postings, self.stride)

        doc_freqs = np.bincount(posting_terms)
        idf = np.log1p((len(entries) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (1 - b + b * lengths[self.entry] / lengths.mean())
        weights = (
            idf[posting_terms] * term_freqs * (k1 + 1) / (term_freqs + length_norm)
        )
        self.weights = weights / np.bincount(self.entry, weights)[self.entry]

        self.block_starts, self.block_sizes = find_equal_runs(
            self.postings // _ENTRIES_PER_BLOCK
        )
        self.blocks = self.postings[self.block_starts] // _ENTRIES_PER_BLOCK
        self.block_maxima = np.maximum.reduceat(self.weights, self.block_starts)
        block_terms, self.block_number = np.divmod(self.blocks, self.n_blocks)
        self.first_block, self.block_counts = find_equal_runs(block_terms)

        # For terms that occur in many blocks, store dense maxima to sum with a matrix product.
        self.is_common = self.block_counts * 8 > self.n_blocks
        self.common_row = np.cumsum(self.is_common) - 1
        self.common_maxima = np.zeros((self.is_common.sum(), self.n_blocks), np.float32)
        is_dense = self.is_common[block_terms]
        dense_indices = (
            self.common_row[block_terms[is_dense]],
            self.block_number[is_dense],
        )
        self.common_maxima[dense_indices] = self.block_maxima[is_dense]

    def terms_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the word hashes found in the vocabulary."""
        term_ids = np.searchsorted(self.vocabulary, hashes)
        positions = np.flatnonzero(
            self.vocabulary.take(term_ids, mode="clip") == hashes
        )
        return positions, term_ids[positions]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Given (query, term) pairs, yield all (query, entry, score) hits at or above `threshold`."""
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[find_equal_runs(pairs)[0]]
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        for start, size in zip(
            *find_equal_runs(query_ids // max(_LANES // self.n_blocks, 1))
        ):
            query_offset = query_ids[start]
            batch = slice(start, start + size)
            cursors = self._open_cursors(
                query_ids[batch] - query_offset, term_ids[batch], threshold
            )
            for hit_query_ids, entry_ids, scores in self._wand(*cursors, threshold):
                yield hit_query_ids + query_offset, entry_ids, scores

    def _open_cursors(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ):
        """Open a cursor per term in each *lane*, a (query, block) pair that may contain a hit."""
        n_queries = query_ids[-1] + 1
        is_common = self.is_common[term_ids]
        has_term = np.zeros((n_queries, len(self.common_maxima)), np.float32)
        has_term[query_ids[is_common], self.common_row[term_ids[is_common]]] = 1
        counts = self.block_counts[term_ids[~is_common]]
        blocks = concat_ranges(self.first_block[term_ids[~is_common]], counts)
        lanes = (
            np.repeat(query_ids[~is_common] * self.n_blocks, counts)
            + self.block_number[blocks]
        )
        rare_bounds = np.bincount(
            lanes, self.block_maxima[blocks], n_queries * self.n_blocks
        )
        upper_bounds = (has_term @ self.common_maxima).ravel() + rare_bounds

        candidate_lanes = np.flatnonzero(upper_bounds >= threshold - _SCORE_TOLERANCE)
        offsets = np.searchsorted(query_ids, np.arange(n_queries + 1))
        counts = np.diff(offsets)[candidate_lanes // self.n_blocks]
        lanes = np.repeat(candidate_lanes, counts)
        lane_terms = term_ids[
            concat_ranges(offsets[candidate_lanes // self.n_blocks], counts)
        ]
        block_keys = lane_terms * self.n_blocks + lanes % self.n_blocks
        blocks = np.searchsorted(self.blocks, block_keys)
        exists = self.blocks.take(blocks, mode="clip") == block_keys
        return lanes[exists], blocks[exists]

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        cursors = self.block_starts[blocks]
        while len(cursors):
            order = np.argsort(lanes * self.stride + self.entry[cursors])
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            starts, sizes = find_equal_runs(lanes)
            entry_ids = self.entry[cursors]
            maxima = self.block_maxima[blocks]
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= np.repeat(upper_bounds[starts] - maxima[starts], sizes)
            # Entries before the pivot have a cumulative upper bound below the threshold.
            meets_threshold = upper_bounds >= threshold - _SCORE_TOLERANCE
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entry_ids, self.stride), starts
            )
            is_aligned = entry_ids[starts] == pivots
            on_pivot = entry_ids == np.repeat(pivots, sizes)
            scores = np.add.reduceat(self.weights[cursors] * on_pivot, starts)
            is_hit = is_aligned & (scores >= threshold)
            yield lanes[starts[is_hit]] // self.n_blocks, pivots[is_hit], scores[is_hit]

            skip = np.maximum(np.repeat(pivots + is_aligned, sizes) - entry_ids, 0)
            cursors = np.searchsorted(self.postings, self.postings[cursors] + skip)
            in_block = cursors < self.block_starts[blocks] + self.block_sizes[blocks]
            lanes = lanes[in_block]
            blocks = blocks[in_block]
            cursors = cursors[in_block]
