"""NumPy helpers for the ragged arrays and hashes that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive rows of these lengths starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive rows of these lengths, the row that it is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes add up to at most ``limit``; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before them."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def list_array(lengths: np.ndarray, items: pa.Array | np.ndarray) -> pa.ListArray:
    """Consecutive items as an Arrow column of lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), items
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as an Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def logistic(log_odds: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Log-odds as probabilities, without overflow at either end. ``out`` may be the log-odds themselves."""
    out = np.multiply(log_odds, 0.5, out=out)
    np.tanh(out, out=out)
    out *= 0.5
    out += 0.5
    return out


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of a hash and an integer."""
    return mix64(hashes * _GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive items, by position of the first; windows double until they are as wide."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class KeyGroups:
    """The entries of an array grouped by equal key. Results are given per entry, in the entries' own order."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        starts = run_start_mask(keys[self._order])
        self._starts = np.flatnonzero(starts)
        self._group = np.empty(len(keys), np.int64)
        self._group[self._order] = np.cumsum(starts) - 1

    def least(self, values: np.ndarray) -> np.ndarray:
        """The smallest value in each entry's group."""
        return self._reduce(np.minimum, values)[self._group]

    def any(self, flags: np.ndarray) -> np.ndarray:
        """Whether a flag is set in each entry's group."""
        return self._reduce(np.logical_or, flags)[self._group]

    def differ(self, values: np.ndarray) -> np.ndarray:
        """Whether each entry's group holds more than one value."""
        return (self._reduce(np.minimum, values) != self._reduce(np.maximum, values))[
            self._group
        ]

    def one_each(self, preferred: np.ndarray | bool = True) -> np.ndarray:
        """A mask of one entry of every group: its first preferred one, or else its first."""
        standing = np.arange(len(self._order)) + np.where(
            preferred, 0, len(self._order)
        )
        return standing == self.least(standing)

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self._order], self._starts)
