"""Word shingling, MinHash signatures and Jaccard similarity for near-duplicate detection."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np

from rollcall.llm.arrays import (
    factorize,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
    value_counts,
    window_hashes,
    window_starts,
)
from rollcall.llm.texts import TextBatch

_BANDS_PER_STEP = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash locality-sensitive hashing (LSH) parameters.

    With the defaults, LSH misses a pair exactly at the threshold with probability 1 in 8 million,
    and pruning drops it even more rarely. Both false negative rates fall quickly above the
    threshold.

    Attributes:
        words: Number of words per shingle.
        threshold: Minimum Jaccard similarity between two shingle sets.
        bands: Number of LSH bands. Texts that match on all values of any band are candidates.
        band_size: Number of MinHash values per band. Each is truncated to one byte, so unequal
            values collide with probability 1/256, which can only keep a candidate longer.
        tolerance: A candidate is pruned once its posterior probability of reaching the threshold,
            given the values compared so far, falls below this value.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 5
    tolerance: float = 1e-8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.bands <= 256 and self.words > 0):
            raise ValueError(f"{self} is out of range")
        if (1 - self.threshold**self.band_size) ** self.bands > 1e-3:
            raise ValueError(
                f"{self} would miss similar pairs; use more or smaller bands"
            )

    def shingles(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. Short texts are padded to one shingle."""
        lengths = np.maximum(np.diff(texts.word_offsets), self.words)
        padding = lengths - np.diff(texts.word_offsets)
        words = np.insert(
            texts.word_hashes, np.repeat(texts.word_offsets[1:], padding), 0
        )
        starts = window_starts(lengths_to_offsets(lengths), self.words)
        return window_hashes(words, self.words)[starts], lengths_to_offsets(
            lengths - self.words + 1
        )

    def signatures(self, texts: TextBatch) -> np.ndarray:
        """Compute each text's MinHash signature as a row of one-byte values."""
        shingles, offsets = self.shingles(texts)
        shingles = (shingles >> 32).astype(np.uint32)
        seeds = mix64(np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64))
        permutations = (
            shingles * multiplier for multiplier in seeds.astype(np.uint32) | 1
        )
        min_hashes = [
            np.minimum.reduceat(permuted, offsets[:-1]) for permuted in permutations
        ]
        return mix64(np.column_stack(min_hashes).astype(np.uint64)).astype(np.uint8)

    def posterior(self, num_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each match count from 0 to ``num_compared``.

        Under a uniform prior the similarity is Beta distributed, and its tail is a binomial sum.
        """
        trials, t = num_compared + 1, self.threshold
        binomial_pmf = (
            comb(trials, k) * t**k * (1 - t) ** (trials - k) for k in range(trials)
        )
        return list(accumulate(binomial_pmf))

    def prune(
        self, signatures: np.ndarray, pairs: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Keep the candidate pairs that may be similar and whose first matching band is ``band``.

        Each column of ``pairs`` holds two row indices. A pair appears in the bucket of every band
        it matches on, so keeping only the first band deduplicates it.
        """
        matches = np.zeros(pairs.shape[1], np.int64)
        band_size = self.band_size
        for start, stop, min_matches in self._steps:
            values = np.ascontiguousarray(
                signatures[:, start * band_size : stop * band_size]
            )
            equal = np.ascontiguousarray(
                (values.take(pairs[0], 0) == values.take(pairs[1], 0)).T
            )
            band_matches = equal.reshape(stop - start, band_size, len(band)).sum(
                axis=1, dtype=np.uint8
            )
            matches += band_matches.sum(axis=0, dtype=np.int64)
            is_earlier_band = np.arange(start, stop, dtype=np.uint8)[:, None] < band
            is_duplicate = ((band_matches == self.band_size) & is_earlier_band).any(
                axis=0
            )
            keep_idx = np.flatnonzero((matches >= min_matches) & ~is_duplicate)
            pairs = pairs.take(keep_idx, axis=1)
            band = band[keep_idx]
            matches = matches[keep_idx]
        return pairs

    def jaccard(self, texts: TextBatch, pairs: np.ndarray) -> np.ndarray:
        """Compute each pair's exact Jaccard similarity. Fastest when sorted by the first index."""
        shingles, offsets = self.shingles(texts)
        _, ids = factorize(shingles)
        keys, _ = value_counts(segment_ids(offsets) * len(ids) + ids)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * len(ids))
        shingle_ids = keys % len(ids)
        sizes = np.diff(offsets)
        in_left = np.zeros(len(ids), bool)
        intersection_sizes = np.zeros(pairs.shape[1], np.int64)
        for start, stop in pairwise(run_offsets(pairs[0])):
            left_row = pairs[0, start]
            right_rows = pairs[1, start:stop]
            left_shingles = shingle_ids[offsets[left_row] : offsets[left_row + 1]]
            in_left[left_shingles] = True
            hits = in_left[
                shingle_ids[concat_ranges(offsets[right_rows], sizes[right_rows])]
            ]
            intersection_sizes[start:stop] = segment_sums(
                hits, lengths_to_offsets(sizes[right_rows])
            )
            in_left[left_shingles] = False
        return intersection_sizes / (sizes[pairs].sum(axis=0) - intersection_sizes)

    @cached_property
    def _steps(self) -> list[tuple[int, int, int]]:
        """The start band, stop band and minimum cumulative match count of each pruning step."""
        steps = []
        for start, stop in pairwise(
            [*range(0, self.bands, _BANDS_PER_STEP), self.bands]
        ):
            probabilities = self.posterior(stop * self.band_size)[:-1]
            steps.append((start, stop, sum(p < self.tolerance for p in probabilities)))
        return steps
