"""Per-text statistics used by the quality rules, vectorized over a chunk of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shutterwatch.llm.arrays import (
    KeyGroups,
    combine_hashes,
    mix64,
    parent_row_indices,
    run_start_mask,
    window_hashes,
)
from shutterwatch.llm.words import WHITESPACE, Words, byte_membership_mask, map_bytes

# Characters typical of markup, code and spam.
SYMBOLS = b"#*$%&|<>"

# Character classes, defined by UTF-8 leading byte. Two-byte characters cover accented letters and the
# alphabets from Greek to Arabic; 0xE2 starts typographic punctuation, arrows and box-drawing characters.
CHARACTER_CLASSES = {
    "letter": string.ascii_lowercase.encode() + bytes(range(0xC3, 0xE0)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": SYMBOLS,
    "operator": b"+/=@[\\]^_`{}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "typographic": bytes([0xC2, 0xE2]),
    "wide": bytes([0xE0, 0xE1, *range(0xE3, 0xF0)]),
    "astral": bytes(range(0xF0, 0xF5)),
}

_REPEAT_NGRAM_SIZE = 3


def character_histograms(words: Words) -> np.ndarray:
    """Count the code points in each of the ``CHARACTER_CLASSES``, returning one row per text.

    A run of digits counts once, so that a phone number does not skew the histogram of a short text.
    """
    n_classes = len(CHARACTER_CLASSES)
    class_by_byte = {
        code: index
        for index, codes in enumerate(CHARACTER_CLASSES.values())
        for code in codes
    }
    classes = map_bytes(
        words.data, bytes(class_by_byte.get(code, n_classes) for code in range(256))
    ).copy()
    digit_offsets = np.flatnonzero(classes == class_by_byte[ord("0")])
    digit_text_idx = np.searchsorted(words.text_offsets, digit_offsets, "right")
    classes[
        digit_offsets[
            ~run_start_mask(
                digit_text_idx, digit_offsets - np.arange(len(digit_offsets))
            )
        ]
    ] = n_classes
    rows = [
        np.bincount(text_classes, minlength=n_classes + 1)
        for text_classes in np.split(classes, words.text_offsets[1:-1])
    ]
    return np.array(rows)[:, :n_classes]


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of the same text."""
    lines = Words(texts, separators=b"\n")
    codes, distinct_lines = lines.encode()
    has_word = np.logical_or.reduceat(
        ~byte_membership_mask(lines.data, WHITESPACE), lines.starts
    )
    is_first = KeyGroups(
        parent_row_indices(lines.counts) * len(distinct_lines) + codes
    ).one_each()
    return lines.count_per_text(has_word & ~is_first)


def count_repeated_words(words: Words, codes: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by a trigram that occurs more than once in that text."""
    text_idx, starts = words.windows(_REPEAT_NGRAM_SIZE)
    ngram_keys = combine_hashes(
        window_hashes(mix64(codes), _REPEAT_NGRAM_SIZE)[starts], text_idx
    )
    return words.count_per_text(
        words.covered(starts[KeyGroups(ngram_keys).differ(starts)], _REPEAT_NGRAM_SIZE)
    )


def normalize_words(vocab: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing ASCII punctuation."""
    return pc.utf8_lower(pc.ascii_trim(vocab, string.punctuation))


def word_histograms(words: Words, columns: np.ndarray, n_columns: int) -> np.ndarray:
    """Count the words assigned to each column, returning one row per text. Negative column indices are ignored."""
    is_counted = columns >= 0
    flat_idx = (
        parent_row_indices(words.count_per_text(is_counted)) * n_columns
        + columns[is_counted]
    )
    return np.bincount(flat_idx, minlength=len(words.counts) * n_columns).reshape(
        len(words.counts), n_columns
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of counts to the reference distribution, or 1 for an empty row."""
    totals = counts.sum(axis=1, keepdims=True)
    shares = counts / np.maximum(totals, 1)
    divergence = (
        _entropy((shares + reference) / 2)
        - (_entropy(shares) + _entropy(reference)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)
