"""b-bit MinHash signatures (Li and König, WWW 2010) and their LSH band keys."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np

from tillbook.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64

_MAX_BANDS = 63


class MinHasher:
    """A MinHash signature generator with LSH parameters derived from a similarity threshold.

    Uses the most selective band layout and the highest estimate `cutoff` that each have a false
    negative rate of at most `miss` for pairs exactly at the threshold. The rate is far lower for
    more similar pairs.
    """

    def __init__(
        self,
        threshold: float,
        permutations: int = 192,
        bits: int = 2,
        miss: float = 1e-6,
    ):
        if not 0 < threshold <= 1 or permutations % 64 or not 1 <= bits <= 32:
            raise ValueError(
                "need 0 < threshold <= 1, 64 n permutations and 1 to 32 bits"
            )
        self.threshold = Fraction(str(threshold))
        self.permutations, self.bits = permutations, bits
        self.salts = mix64(
            np.arange(1, permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        self.multipliers = self.salts.astype(np.uint32) | 1
        self.chance = 0.5**bits

        layouts = [
            (rows, bands)
            for rows in range(permutations, 0, -1)
            for bands in range(1, min(permutations // rows, _MAX_BANDS) + 1)
            if (1 - threshold**rows) ** bands <= miss
        ]
        if not layouts:
            raise ValueError(f"the threshold {threshold} is too low for banding")
        self.band_rows, self.bands = layouts[0]

        match_prob = threshold + (1 - threshold) * self.chance
        binomial_cdf = accumulate(
            math.comb(permutations, k)
            * match_prob**k
            * (1 - match_prob) ** (permutations - k)
            for k in range(permutations)
        )
        self.cutoff = self._corrected(
            sum(tail_prob <= miss for tail_prob in binomial_cdf)
        )

    def sign(
        self, shingles: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return band keys and packed signatures for concatenated shingle sets, one row per set."""
        values = shingles.astype(np.uint32)
        non_empty = sizes > 0
        starts = sizes_to_offsets(sizes)[:-1][non_empty]
        permuted = np.empty_like(values)
        non_empty_minima = np.empty((self.permutations, len(starts)), np.uint32)
        for multiplier, row in zip(self.multipliers, non_empty_minima):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        minima = np.zeros((len(sizes), self.permutations), np.uint64)
        minima[non_empty] = non_empty_minima.T
        # A product's low bits depend on few input bits, so rehash the minima first.
        minima = mix64(minima + self.salts)

        banded = minima[:, : self.bands * self.band_rows].reshape(
            len(sizes), self.bands, -1
        )
        bit_planes = [
            np.packbits((minima >> bit) & 1 > 0, axis=1) for bit in range(self.bits)
        ]
        return banded.sum(axis=2).view(np.int64), np.hstack(bit_planes).view(np.uint64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to several others from packed signatures."""
        bit_planes = (others ^ signature).reshape(
            len(others), self.bits, self.permutations // 64
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.permutations - n_mismatches)

    def is_similar(self, intersection: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold exactly, given the intersection size and summed set sizes."""
        union = size_sum - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _corrected(self, n_matches):
        """Convert a match count to a similarity, correcting for random low-bit collisions."""
        return (n_matches / self.permutations - self.chance) / (1 - self.chance)
