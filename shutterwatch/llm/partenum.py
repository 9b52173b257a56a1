"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Two sets with Jaccard similarity ``t`` have a Hamming distance of at most ``(1 - t) / (1 + t)`` times their
combined size. Sets are grouped into bands by size. Each band splits the shingle domain into more partitions
than half the maximum distance between its similar sets, and each partition into three parts. A signature
is a hash of a set's shingles in two parts of one partition. Some partitions contain at most one difference,
so both sets share the signature that omits the differing part.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from shutterwatch.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    run_start_mask,
    window_hashes,
)
from shutterwatch.llm.words import Words

PARTS = 3

# With more than the required 0.5 partitions per difference, similar sets share many signatures
# instead of one, so each set's most frequent signatures can be pruned.
_PARTITIONS_PER_DIFFERENCE = 0.625
_SPARE_PARTITIONS = 4
_BAND_GROWTH = Fraction(3, 2)
_MAX_SET_SIZE = 1 << 31


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles, with A-Z lowercased, as sorted 64-bit hashes.

    A text shorter than ``width`` words yields one shingle, and a text without words yields none.
    """
    words = Words(texts, lower_case=True)
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    shingles = window_hashes(padded, width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(padded_offsets, counts)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


class PartEnum:
    """The signature scheme for one Jaccard similarity threshold. Threshold comparisons use integer arithmetic."""

    def __init__(self, threshold: float):
        if not 0.01 <= threshold <= 1:
            raise ValueError("threshold must be between 0.01 and 1")
        ratio = Fraction(threshold).limit_denominator(10_000)
        self._shared, self._of = ratio.as_integer_ratio()
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_BAND_GROWTH, 1 / ratio)) + 1
            )
        self._band_tops = np.array(upper_bounds)
        max_distances = self._differences(self._band_tops, self._band_tops)
        self._partitions = (
            np.ceil(max_distances * _PARTITIONS_PER_DIFFERENCE).astype(np.int64)
            + _SPARE_PARTITIONS
        )

    def is_similar(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether sets with the given sizes and overlap reach the Jaccard threshold."""
        return overlap * self._of >= (size + other_size - overlap) * self._shared

    def estimate(self, n_shingles: int) -> int:
        """Estimate the signature count for sets totalling ``n_shingles`` shingles.

        The upper bounds of a set's bands sum to about 2.5 times its size.
        """
        return int(
            2.5 * n_shingles * PARTS * (self._partitions[-1] / self._band_tops[-1])
        )

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures each set shares with a similar set, as (even band, odd band) columns."""
        set_indices, bands = self._bands(sizes)
        max_match_sizes = np.minimum(
            self._largest_partner(sizes[set_indices]), self._band_tops[bands]
        )
        max_distances = self._differences(sizes[set_indices], max_match_sizes)
        n_partitions = self._partitions[bands]
        min_shared = np.zeros((len(sizes), 2), np.int64)
        # The first difference in a partition changes all but one of its signatures, and a second can change the last.
        min_shared[set_indices, bands % 2] = (
            PARTS * n_partitions
            - max_distances
            - (PARTS - 2) * np.minimum(max_distances, n_partitions)
        )
        return min_shared

    def signatures(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and set index of every signature. The hash's lowest bit is the parity of its band."""
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        set_indices, bands = self._bands(sizes)
        n_parts = self._partitions[bands] * PARTS

        shingles = np.concatenate(
            [np.empty(0, np.uint64), *(sets[index] for index in set_indices)]
        )
        assignment_indices = parent_row_indices(sizes[set_indices])
        part_offsets = lengths_to_offsets(n_parts)
        part_indices = (shingles >> np.uint64(34)).astype(np.int64) * n_parts[
            assignment_indices
        ] >> 30
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_hashes, part_offsets[assignment_indices] + part_indices, shingles
        )
        part_hashes = part_hashes.reshape(-1, PARTS)
        leave_one_out_hashes = (
            part_hashes.sum(axis=1, keepdims=True) - part_hashes
        ).ravel()

        assignment_indices = parent_row_indices(n_parts)
        keys = combine_hashes(
            combine_hashes(mix64(bands)[assignment_indices], concat_ranges(0, n_parts)),
            leave_one_out_hashes,
        )
        return (
            keys << np.uint64(1) | (bands % 2).astype(np.uint64)[assignment_indices],
            set_indices[assignment_indices],
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each non-empty set to its size band, and also to the next band if a similar set could fall there."""
        primary_bands = np.searchsorted(self._band_tops, sizes)
        non_empty_sets = np.flatnonzero(sizes)
        next_band_sets = np.flatnonzero(
            self._largest_partner(sizes) > self._band_tops[primary_bands]
        )
        return np.concatenate([non_empty_sets, next_band_sets]), np.concatenate(
            [primary_bands[non_empty_sets], primary_bands[next_band_sets] + 1]
        )

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self._of // self._shared

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (
            (size + other_size) * (self._of - self._shared) // (self._of + self._shared)
        )
