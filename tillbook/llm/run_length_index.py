"""A run-length Burrows-Wheeler transform (BWT) index over one shard of short byte strings.

The BWT lists the symbol preceding each suffix, in sorted suffix order. Repetitive text produces
long runs of one symbol, so the index stores only a few values per run: its start, its target under
the last-to-first (LF) mapping, and the suffix array sample at its end (the r-index of Gagie,
Navarro and Prezza, SODA 2018). The full suffix array is discarded after construction.
"""

from collections.abc import Sequence

import numpy as np

from tillbook.llm.arrays import (
    run_start_mask,
    find_equal_runs,
    sizes_to_offsets,
    concat_ranges,
)
from tillbook.llm.texts import sliding_uint64_view, pack_texts

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse. `symbols` must end with a unique zero sentinel.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(rows):
        by_key = np.argsort(keys)
        suffixes = suffixes[by_key]
        is_run_start = run_start_mask(keys[by_key])
        ranks = np.maximum.accumulate(rows * is_run_start)
        suffix_array[rows], rank[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[tied] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array, rank


class RunLengthIndex:
    """An r-index over concatenated strings. Positions are global; strings begin at `starts`."""

    def __init__(self, strings: Sequence[bytes]):
        self.data, self.starts, self.sizes = pack_texts(strings)
        self.ends = self.starts + self.sizes
        self.size = int(self.ends[-1]) + 2
        symbols = (
            np.frombuffer(self.data, np.uint8, self.size).astype(np.int16) + _FIRST_BYTE
        )
        symbols[0] = symbols[self.ends] = _SEPARATOR
        symbols[-1] = _END
        suffix_array, inverse_suffix_array = build_suffix_array(symbols)

        bwt = symbols[suffix_array - 1]
        self.run_starts, run_sizes = find_equal_runs(bwt)
        self.run_end_samples = suffix_array[self.run_starts + run_sizes - 1]
        by_symbol = np.argsort(bwt[self.run_starts], kind="stable")
        # LF maps each run to consecutive rows, directly after the previous run in symbol order.
        self.run_targets = np.empty_like(by_symbol)
        self.run_above = np.empty_like(by_symbol)
        self.run_targets[by_symbol] = sizes_to_offsets(run_sizes[by_symbol])[:-1]
        self.run_above[by_symbol] = np.roll(by_symbol, 1)
        # Starting points for the backward traversal of each string.
        self.entry_rows = inverse_suffix_array[self.ends]
        self.entry_samples = suffix_array[self.entry_rows - 1]

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's suffix array predecessor and their common prefix length in bytes.

        All strings are traversed together, from right to left. Within a run, the previous row is
        preceded by the same byte, so the match grows by one. At the start of a run the match
        restarts from a sampled run end, which is the only case that needs byte comparisons.
        """
        predecessors = np.zeros(self.size, np.int64)
        is_restart = np.ones(self.size, bool)
        longest_first = np.argsort(-self.sizes)
        active_counts = np.searchsorted(
            -self.sizes[longest_first], -np.arange(self.sizes.max())
        )
        row, predecessor, position = (
            column[longest_first]
            for column in (self.entry_rows, self.entry_samples, self.ends)
        )
        row_to_run = np.repeat(
            np.arange(len(self.run_starts), dtype=np.int32),
            np.diff(self.run_starts, append=self.size),
        )
        for count in active_counts.tolist():
            run = row_to_run[row[:count]]
            run_offset = row[:count] - self.run_starts[run]
            row = self.run_targets[run] + run_offset
            position = position[:count] - 1
            sample = self.run_end_samples[self.run_above[run]]
            predecessor = np.where(run_offset, predecessor[:count], sample) - 1
            predecessors[position], is_restart[position] = predecessor, run_offset == 0

        restarts = np.flatnonzero(is_restart)
        match_ends = restarts + self._common_prefixes(restarts, predecessors[restarts])
        return predecessors, np.repeat(
            match_ends, np.diff(restarts, prepend=-1)
        ) - np.arange(self.size)

    def first_occurrences(self, length: int) -> np.ndarray:
        """Return a mask of the positions where each `length`-byte substring first occurs."""
        predecessors, match_lengths = self.matching_statistics()
        matches = np.flatnonzero(match_lengths >= length)
        # A substring's occurrences are adjacent in the index, so predecessors lead to one root.
        root = np.arange(self.size)
        root[matches] = predecessors[matches]
        while not np.array_equal(ancestors := root[root[matches]], root[matches]):
            root[matches] = ancestors
        earliest = np.arange(self.size)
        np.minimum.at(earliest, root[matches], matches)
        is_first = np.zeros(self.size, bool)
        is_first[concat_ranges(self.starts, np.maximum(self.sizes - length + 1, 0))] = (
            True
        )
        is_first[matches] = is_first[root[matches]] = False
        is_first[earliest[root[matches]]] = True
        return is_first

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of each position pair, capped at either string's end."""
        remaining = np.zeros(self.size, np.int64)
        remaining[1:-1] = np.repeat(self.ends, self.sizes + 1) - np.arange(
            1, self.size - 1
        )
        limit = np.minimum(remaining[left], remaining[right])
        blocks = sliding_uint64_view(self.data).copy()
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limit)
        offset = 0
        while len(active):
            diff_bits = blocks[left[active] + offset] ^ blocks[right[active] + offset]
            equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lengths[active] += equal_bits >> 3
            offset += 8
            active = active[(diff_bits == 0) & (limit[active] > offset)]
        return np.minimum(lengths, limit)
