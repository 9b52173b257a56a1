"""Vectorized suffix array construction and search over one shard of integer symbols."""

from __future__ import annotations

import numpy as np

from shutterwatch.llm.arrays import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix, in lexicographic order.

    Symbols must be non-negative and end with a unique sentinel. Uses prefix doubling: each round
    sorts the suffixes that are still tied by the rank of their second half.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


def find_ranges(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    query: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each ``query[start : start + length]``, return the range of suffixes that have it as a prefix.

    All ranges are narrowed together by binary search, one symbol at a time. The query must not contain
    the shard's sentinel (its last symbol).
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffixes))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (depth < lengths))
        targets = query[starts[active] + depth]
        low[active] = _lower_bound(
            symbols[depth:], suffixes, low[active], high[active], targets
        )
        high[active] = _lower_bound(
            symbols[depth:], suffixes, low[active], high[active], targets + 1
        )
    return low, high


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffixes[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low
