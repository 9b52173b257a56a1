"""Ratcliff-Obershelp similarity of names, for which Spark has no built-in."""

from __future__ import annotations

import math
from collections.abc import Sequence
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

LONG_NAME_LENGTH = 200

# Smaller score gaps may be lost to rounding. Base scores are capped so that totals can still resolve this gap.
_PRUNING_TOLERANCE = 1e-6
_MAX_BASE_SCORE = 1e6


def name_similarity(name: str | None, other: str | None) -> float:
    """Return the similarity of two names from 0 to 1, ignoring case and surrounding whitespace.

    Matches the longest common substring (the earliest in ``name`` on ties), then repeats on its left
    and right. The measure is not symmetric. A null or empty name scores 0. If ``other`` has at least
    :data:`LONG_NAME_LENGTH` characters, its frequent characters can extend a match but not start one.
    """
    if not name or not other:
        return 0.0
    name = name.lower().strip()
    other = other.lower().strip()
    if len(other) >= LONG_NAME_LENGTH:
        return SequenceMatcher(None, name, other).ratio()
    if name == other:
        return 1.0
    matched_chars = 0
    unmatched = [(name, other)]
    while unmatched:
        a, b = unmatched.pop()
        substring = _longest_common_substring(a, b)
        if substring:
            matched_chars += len(substring)
            (a_left, _, a_right), (b_left, _, b_right) = a.partition(
                substring
            ), b.partition(substring)
            if a_left and b_left:
                unmatched.append((a_left, b_left))
            if a_right and b_right:
                unmatched.append((a_right, b_right))
    return 2.0 * matched_chars / (len(name) + len(other))


def name_similarities(name: Column | str, others: Column | str) -> Column:
    """Compute the similarity of ``name`` to each name in the array ``others`` with an Arrow UDF."""

    def score_batch(names: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), candidate_lists.to_pylist())
        scores = [
            [name_similarity(query, candidate) for candidate in candidates or ()]
            for query, candidates in pairs
        ]
        return pa.array(scores, pa.list_(pa.float64()))

    return F.arrow_udf(score_batch, ArrayType(DoubleType()))(name, others)


def pruned_name_similarities(
    name: Column | str, others: Column | str, head_starts: Column
) -> Column:
    """Like :func:`name_similarities`, for finding the highest sum of base score (``head_starts``) and similarity.

    Candidates that have no base score, or could not rank first even with an exact match, are pruned and get null.
    """

    def score_batch(
        names: pa.Array, candidate_lists: pa.Array, base_scores: pa.Array
    ) -> pa.Array:
        scores = map(
            _score_with_pruning,
            names.to_pylist(),
            candidate_lists.to_pylist(),
            base_scores.to_pylist(),
        )
        return pa.array(list(scores), pa.list_(pa.float64()))

    return F.arrow_udf(score_batch, ArrayType(DoubleType()))(name, others, head_starts)


def _score_with_pruning(
    name: str | None,
    others: Sequence[str | None] | None,
    head_starts: Sequence[float | None] | None,
) -> list[float | None]:
    similarities = [None] * len(others or ())
    best_total = -math.inf
    candidates = [
        (base_score, index)
        for index, base_score in enumerate(head_starts or ())
        if base_score is not None
    ]
    for base_score, index in sorted(candidates, reverse=True):
        if base_score + 1 + _PRUNING_TOLERANCE < best_total:
            break
        similarities[index] = name_similarity(name, others[index])
        best_total = max(
            best_total, min(base_score, _MAX_BASE_SCORE) + similarities[index]
        )
    return similarities


def _longest_common_substring(a: str, b: str) -> str:
    """Find the longest common substring with a sliding window over ``a`` that grows whenever it occurs in ``b``."""
    longest = window = ""
    for char in a:
        window += char
        if window in b:
            longest = window
        else:
            window = window[1:]
    return longest
