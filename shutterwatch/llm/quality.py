"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and common words, whereas tables,
keyword lists, all-caps text and symbol spam do not. A document is kept if it passes the base rules and
both of its histograms are within a Jensen-Shannon distance threshold of some language profile.

Short texts are handled in two ways: below ``min_words`` they fail the base rules, and above it the
thresholds are relaxed to allow for the sampling noise expected at their length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.llm import text_statistics as statistics
from shutterwatch.llm.arrays import (
    list_array,
    concat_ranges,
    parent_row_indices,
    struct_array,
)
from shutterwatch.llm.frames import limit_arrow_batch_size, stored
from shutterwatch.llm.words import Words, chunk_slices, text_chunks
from shutterwatch.operators.ranking import top_n_per_group

COMMON_WORDS = 20
MIN_DOCUMENTS = 5

# A sample of n items over k bins has an expected divergence of about k / (8 ln 2 n). Allow twice that.
_SAMPLING_NOISE_FACTOR = 2 / (8 * np.log(2))
_QUANTIZATION_STEPS = 10_000
_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_lang string, character_distance double, word_distance double"""


class LanguageProfile(NamedTuple):
    """A language's character class and common word distributions. The last word bin covers all other words."""

    lang: str
    character_shares: np.ndarray
    words: Sequence[str]
    word_shares: np.ndarray


class QualityThresholds(NamedTuple):
    """Thresholds for the base rules, and the maximum distances allowed for a long text."""

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.16
    word_distance: float = 0.3


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept`` and distances to its ``nearest_lang``.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (see ``text_statistics``). A text fails the base rules if it is null,
    has too few words, or has too many repeated words. Each text is scored against its nearest profile (the
    first one on ties), so a mislabeled or null ``lang`` is harmless. If a ``lang`` has no profile, or
    ``profiles`` is empty, only the base rules apply and the distances are null.
    Rows with null or duplicate ids are evaluated too. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id", _quality_column(profiles, thresholds).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns. Requires no shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(_quality_column(profiles, thresholds)["kept"])


def fit_language_profiles(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    n_common_words: int = COMMON_WORDS,
    min_documents: int = MIN_DOCUMENTS,
    max_languages: int | None = None,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` in ``docs`` from its distinct texts of at least ``thresholds.min_words`` words.

    The input does not need to be clean. Each text casts one vote for each of its most frequent words, and
    frequencies are medians across texts, so profiles are robust to duplicates and to a minority of junk.
    A null ``lang`` is treated as ``""``. Languages with fewer than ``min_documents`` qualifying texts are
    skipped. All others get a profile, unless ``max_languages`` limits the result to the largest ones.
    Every text is compared with every profile, so evaluation time grows with the number of profiles.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = F.col("text").cast("string")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    texts = docs.select(
        lang.alias("lang"), F.xxhash64(text).alias("text_id"), text.alias("text")
    )

    extract_top_words = partial(
        _extract_top_words, min_words=thresholds.min_words, n_votes=n_common_words
    )
    top_words_per_text = stored(
        texts.mapInArrow(
            extract_top_words, "lang string, text_id long, words array<string>"
        ).distinct()
    )
    languages = (
        top_words_per_text.groupBy("lang")
        .count()
        .where(F.col("count") >= min_documents)
    )
    if max_languages is not None:
        languages = languages.orderBy(F.desc("count"), "lang").limit(max_languages)
    lang_names = [row.lang for row in languages.collect()]
    votes = top_words_per_text.where(F.col("lang").isin(lang_names)).select(
        "lang", F.explode("words").alias("word")
    )
    vote_counts = votes.groupBy("lang", "word").count()
    ranked_words = top_n_per_group(
        vote_counts, ["lang"], [F.desc("count"), "word"], n_common_words, "rank"
    )
    words_by_lang = {name: [] for name in sorted(lang_names)}
    for row in sorted(ranked_words.collect(), key=lambda row: row.rank):
        words_by_lang[row.lang].append(row.word)

    compute_histograms = partial(
        _compute_quantized_histograms,
        min_words=thresholds.min_words,
        common=words_by_lang,
    )
    histograms = texts.mapInArrow(
        compute_histograms, "lang string, text_id long, shares array<long>"
    ).distinct()
    medians = (
        histograms.select("lang", F.posexplode("shares"))
        .groupBy("lang", "pos")
        .agg(F.median("col"))
    )
    medians_by_lang = {name: [] for name in words_by_lang}
    for name, _, median in sorted(medians.collect()):
        medians_by_lang[name].append(median)
    return [
        _build_language_profile(
            name, words_by_lang[name], np.array(medians_by_lang[name])
        )
        for name in words_by_lang
    ]


def _build_language_profile(
    lang: str, words: Sequence[str], medians: np.ndarray
) -> LanguageProfile:
    # Smooth by half a quantization step so that a bin with a zero median keeps a nonzero probability.
    char_freqs, word_freqs = np.split(
        medians + 0.5, [len(statistics.CHARACTER_CLASSES)]
    )
    return LanguageProfile(
        lang, char_freqs / char_freqs.sum(), words, word_freqs / word_freqs.sum()
    )


def _extract_top_words(
    batches: Iterator[pa.RecordBatch], min_words: int, n_votes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``n_votes`` most frequent words of each text with at least ``min_words`` words.

    A word must occur at least twice in the text. Ties are broken lexicographically.
    """
    for chunk in text_chunks(batches):
        words = Words(chunk["text"])
        codes, vocab = words.encode()
        terms = statistics.normalize_words(vocab).dictionary_encode()
        n_terms = max(1, len(terms.dictionary))
        term_idx = terms.indices.to_numpy()[codes]
        pair_keys, counts = np.unique(
            parent_row_indices(words.counts) * n_terms + term_idx, return_counts=True
        )
        text_idx, term_idx = np.divmod(pair_keys[counts > 1], n_terms)
        term_counts = pa.record_batch(
            {
                "text": text_idx,
                "count": counts[counts > 1],
                "word": terms.dictionary.take(term_idx),
            }
        )
        term_counts = term_counts.filter(pc.not_equal(term_counts["word"], ""))
        term_counts = term_counts.sort_by(
            [("text", "ascending"), ("count", "descending"), ("word", "ascending")]
        )
        terms_per_text = np.bincount(
            term_counts["text"].to_numpy(), minlength=len(chunk)
        )
        top_words = (
            term_counts["word"]
            .filter(concat_ranges(0, terms_per_text) < n_votes)
            .cast(pa.string())
        )
        top_word_lists = list_array(np.minimum(terms_per_text, n_votes), top_words)
        yield chunk.select(["lang", "text_id"]).append_column(
            "words", top_word_lists
        ).filter(words.counts >= min_words)


def _compute_quantized_histograms(
    batches: Iterator[pa.RecordBatch],
    min_words: int,
    common: Mapping[str, Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Yield the concatenated character and word histograms of each text with at least ``min_words`` words.

    Frequencies are quantized to integers so that exact medians can be computed in bounded memory.
    """
    for chunk in text_chunks(batches):
        for lang in common.keys() & pc.unique(chunk["lang"]).to_pylist():
            rows = chunk.filter(pc.equal(chunk["lang"], lang))
            words = Words(rows["text"])
            codes, vocab = words.encode()
            common_counts = _common_word_counts(
                words, codes, statistics.normalize_words(vocab), common[lang]
            )
            histograms = (statistics.character_histograms(words), common_counts)
            quantized = np.hstack(
                [
                    _QUANTIZATION_STEPS
                    * hist
                    // hist.sum(axis=1, keepdims=True).clip(1)
                    for hist in histograms
                ]
            )
            shares = list_array(
                np.full(len(rows), quantized.shape[1]), quantized.ravel()
            )
            yield rows.select(["lang", "text_id"]).append_column(
                "shares", shares
            ).filter(words.counts >= min_words)


def _common_word_counts(
    words: Words, codes: np.ndarray, terms: pa.Array, common: Sequence[str]
) -> np.ndarray:
    columns = pc.index_in(terms, pa.array(common, terms.type)).fill_null(-1).to_numpy()
    counts = statistics.word_histograms(words, columns[codes], len(common))
    return np.column_stack([counts, words.counts - counts.sum(axis=1)])


def _quality_column(
    profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> Column:
    @F.arrow_udf(_QUALITY_SCHEMA)
    def evaluate_batch(texts: pa.Array, base_rules_only: pa.Array) -> pa.Array:
        results = [
            _evaluate_chunk(texts[rows], base_rules_only[rows], profiles, thresholds)
            for rows in chunk_slices(texts)
        ]
        return pa.concat_arrays(results)

    has_profile = (
        F.col("lang").cast("string").isin([profile.lang for profile in profiles])
    )
    return evaluate_batch(
        F.col("text").cast("string"),
        (F.isnotnull("lang") & ~has_profile) | F.lit(not profiles),
    )


def _evaluate_chunk(
    texts: pa.Array,
    base_rules_only: pa.Array,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> pa.Array:
    words = Words(texts)
    codes, vocab = words.encode()
    terms = statistics.normalize_words(vocab)
    char_counts = statistics.character_histograms(words)
    counts_by_class = dict(zip(statistics.CHARACTER_CLASSES, char_counts.T))
    n_repeat_words = statistics.count_repeated_words(words, codes)
    base_failed = (words.counts < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
    )

    nearest_lang = np.full(len(texts), None)
    distances = np.full((2, len(texts)), np.nan)
    min_distance_ratio = np.where(
        base_rules_only.to_numpy(zero_copy_only=False), 0, np.inf
    )
    for profile in profiles:
        common_counts = _common_word_counts(words, codes, terms, profile.words)
        char_scores = _distances_to_profile(
            char_counts, profile.character_shares, thresholds.character_distance
        )
        word_scores = _distances_to_profile(
            common_counts, profile.word_shares, thresholds.word_distance
        )
        distance, distance_ratio = np.stack([char_scores, word_scores], axis=1)
        is_closer = distance_ratio.max(axis=0) < min_distance_ratio
        nearest_lang[is_closer], distances[:, is_closer] = (
            profile.lang,
            distance[:, is_closer],
        )
        min_distance_ratio = np.minimum(min_distance_ratio, distance_ratio.max(axis=0))

    return struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).fill_null(0).to_numpy()
        - counts_by_class["space"],
        n_symbols=counts_by_class["symbol"],
        n_dup_lines=statistics.count_duplicate_lines(texts),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (min_distance_ratio <= 1),
        nearest_lang=pa.array(nearest_lang, pa.string()),
        character_distance=pa.array(distances[0], from_pandas=True),
        word_distance=pa.array(distances[1], from_pandas=True),
    )


def _distances_to_profile(
    counts: np.ndarray, reference: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance to ``reference``, and its ratio to the length-adjusted threshold."""
    distance = statistics.jensen_shannon_distance(counts, reference)
    return distance, distance / np.sqrt(
        threshold**2
        + _SAMPLING_NOISE_FACTOR * len(reference) / counts.sum(axis=1).clip(1)
    )
