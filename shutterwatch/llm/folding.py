"""Normalize text by character folding so that obfuscated spellings of a word share one canonical form."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

from shutterwatch.llm.arrays import run_start_mask

# Characters that look like a Latin letter, mostly Cyrillic and Greek. Since 1 can replace either i or l,
# those two letters are folded together.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "lіІιΙıӏł",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ѡω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak substitutions: digits and symbols used in place of letters.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = np.array(
    [ord(SUBSTITUTIONS.get(chr(code), chr(code))) for code in range(ord("a"))],
    np.uint32,
)
_INVISIBLE = 0
_BREAK = ord("\n")
_SPACE = ord(" ")


def fold(texts: Sequence[str | None]) -> list[str]:
    """Return each text as normalized words, separated and surrounded by single spaces. Nulls are treated as empty.

    Folds case and width, strips accents and invisible characters, and maps homoglyphs to Latin letters.
    Substitutions apply to digit runs adjacent to a letter, ``$`` before an alphanumeric character, and ``@``
    between two. Standalone numbers are preserved. All other non-alphanumeric characters are word separators.
    """
    if not len(texts):
        return []
    padded = [f" {text or ''} " for text in texts]
    codepoints = np.frombuffer(" ".join(padded).encode("utf-32-le"), "<u4")
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(unique_codepoints[-1] + 1, "<u4")
    lookup[unique_codepoints] = [
        _fold_character(chr(codepoint)) for codepoint in unique_codepoints
    ]
    codepoints = lookup[codepoints]
    codepoints[np.cumsum([len(text) + 1 for text in padded])[:-1] - 1] = _BREAK
    codepoints = codepoints[codepoints != _INVISIBLE]
    _apply_substitutions(codepoints)
    is_space = codepoints == _SPACE
    return (
        codepoints[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        .tobytes()
        .decode("utf-32-le")
        .split("\n")
    )


def _fold_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    base_chars = [
        part
        for part in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(part)
    ]
    base = (
        base_chars[0]
        if len(base_chars) == 1 and character not in _HOMOGLYPH_TO_LATIN
        else character
    )
    lower = base.lower()[0]
    folded = _HOMOGLYPH_TO_LATIN.get(base) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
    return (
        ord(folded)
        if unicodedata.category(folded)[0] in "LMN" or folded in SUBSTITUTIONS
        else _SPACE
    )


def _apply_substitutions(codepoints: np.ndarray) -> None:
    """Decode leetspeak in place. After folding, only digits, ``@`` and ``$`` sort between space and the letters."""
    positions = np.flatnonzero((codepoints > _SPACE) & (codepoints < ord("a")))
    is_symbol = np.isin(codepoints[positions], (ord("@"), ord("$")))
    symbol_idx = positions[is_symbol]
    digit_idx = positions[~is_symbol]
    symbols = codepoints[symbol_idx]
    codepoints[symbol_idx] = _SPACE
    in_word = (codepoints[symbol_idx + 1] > _SPACE) & (
        (symbols == ord("$")) | (codepoints[symbol_idx - 1] > _SPACE)
    )

    is_run_start = run_start_mask(digit_idx - np.arange(len(digit_idx)))
    has_adjacent_letter = (codepoints[digit_idx[is_run_start] - 1] >= ord("a")) | (
        codepoints[digit_idx[np.roll(is_run_start, -1)] + 1] >= ord("a")
    )
    replace_idx = digit_idx[has_adjacent_letter[np.cumsum(is_run_start) - 1]]
    codepoints[replace_idx] = _SUBSTITUTION_TABLE[codepoints[replace_idx]]
    codepoints[symbol_idx[in_word]] = _SUBSTITUTION_TABLE[symbols[in_word]]
