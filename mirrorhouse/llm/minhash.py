"""MinHash signatures of word shingles and Bayesian pruning of candidate pairs (BayesLSH).

Two texts match on a MinHash value with probability equal to their Jaccard similarity. Given a
uniform prior, the posterior after ``m`` matches and ``k`` mismatches is Beta(m + 1, k + 1).
A pair is pruned as soon as its probability of reaching the threshold is negligible (Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mirrorhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    expand_counts,
)
from mirrorhouse.llm.words import Words

SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHashSearch:
    """Similarity threshold and parameters for candidate generation and pruning.

    Two texts are candidates if they match on all ``band_rows`` values in any of the ``bands``. Their
    signatures are then compared ``step`` values at a time, stopping once the probability of reaching
    ``threshold`` falls below ``tolerance``. With the defaults, the false negative rate is under one
    in 100,000 for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def size(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.band_rows

    def shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the per-text offsets. A short text is a single shingle."""
        offsets = counts_to_offsets(
            np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        hashes = np.zeros(offsets[-1], np.uint64)
        text_idx, start = words.windows(self.shingle_words)
        hashes[offsets[text_idx] + start] = words.window_hashes(self.shingle_words)[
            words.first[text_idx] + start
        ]
        text_idx, position = expand_counts(
            words.counts * (words.counts < self.shingle_words)
        )
        positional_hashes = (
            words.hashes[words.first[text_idx] + position]
            + position.view(np.uint64) * GOLDEN_RATIO_64
        )
        np.add.at(hashes, offsets[text_idx], mix64(positional_hashes))
        return hashes, offsets

    def signatures(self, words: Words) -> np.ndarray:
        """Return one row per text: 16 bits of its minimum hash under each of ``size`` permutations."""
        hashes, offsets = self.shingles(words)
        odd_hashes = (hashes >> 32).astype(np.uint32) | 1
        multipliers = mix64(
            np.arange(1, self.size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(odd_hashes * factor, offsets[:-1])
            for factor in multipliers | 1
        ]
        return (np.stack(min_hashes, axis=1) >> 1).astype(SIGNATURE_DTYPE)

    def chance_of_similarity(self, matches: int, num_compared: int) -> float:
        """Return the posterior P(similarity >= threshold), a Beta tail computed as a binomial sum."""
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(matches + 1)
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to pass pruning, keyed by the number of values compared."""
        return {
            n: next(m for m in range(n + 1) if m == n or self._is_plausible(m, n))
            for n in [*range(self.step, self.size, self.step), self.size]
        }

    def _is_plausible(self, matches: int, num_compared: int) -> bool:
        return self.chance_of_similarity(matches, num_compared) >= self.tolerance

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Filter ``pairs``, a 2 x N array of signature indices, to those passing every pruning step."""
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for num_compared, min_matches in self.least_matches.items():
            left, right = signatures[:, start:num_compared].take(pairs, axis=0)
            matches += (left == right).sum(axis=1, dtype=np.uint16)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = num_compared
        return pairs

    def first_met_in(
        self, signatures: np.ndarray, pairs: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Return the ``pairs`` with no matching band before ``band``, which is given per signature."""
        values = signatures.reshape(-1, self.bands, self.band_rows).astype(np.uint64)
        band_keys = mix64(
            values + np.arange(self.band_rows, dtype=np.uint64) * GOLDEN_RATIO_64
        ).sum(axis=2)
        # From a signature's current band onward, use a unique key so that it never matches.
        unique_keys = np.arange(len(band_keys), dtype=np.uint64)
        for earlier_band in range(band.max()):
            key = np.where(earlier_band < band, band_keys[:, earlier_band], unique_keys)
            pairs = pairs[:, key[pairs[0]] != key[pairs[1]]]
        return pairs
