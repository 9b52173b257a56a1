"""License detection using the Dice coefficient over word bigrams, with Spark built-in functions only.

A license may be a whole file, a few paragraphs of a long text or part of a sentence. Candidate passages
therefore include the full document, every sentence, line and paragraph, every sliding window with a template's
word count, and every run of consecutive paragraphs close to that length. Passages and templates are normalised
to lowercase alphanumeric tokens. Sets of ``a`` and ``b`` bigrams score at most ``2 min(a, b) / (a + b)``,
so a size filter skips the templates for which a passage cannot reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.llm.frames import select_id_and_text
from shutterwatch.llm.license_templates import TEMPLATES
from shutterwatch.session import broadcast_if_small, create_local_dataframe

THRESHOLD = 0.75

# Windows and paragraph runs are searched per block. Blocks overlap, so each one fully contains
# every passage that starts in its first BLOCK_WORDS words.
BLOCK_WORDS = 512

# Sentence, line and paragraph delimiters. A line containing only comment markers counts as blank.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
_PASSAGE_BREAKS = (r"(?<=[.!?])\s+(?=\p{Lu})", r"\n", _PARAGRAPH_BREAK)
_WORD, _GAP = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]*+"
_TEMPLATE_INDEX_SCHEMA = "size_class int, least int, most int, width int, longest int, license string, template array<string>"


class _TemplateIndex(NamedTuple):
    """The template lookup table, prefilter bigrams, all template bigrams, and maximum window or run length in words."""

    templates: DataFrame
    key_bigrams: list[str]
    bigrams: list[str]
    longest: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each ``doc_id`` with its best match (``license``, ``dice``, ``passage``) and all its ``licenses``, sorted.

    ``templates`` are (license, text) pairs. Each passage is assigned to its most similar template if the score
    reaches ``threshold``; ties are broken by license name. Passages are selected by descending score, then
    descending length, and one is dropped if a selected passage covers at least half of it. Unmatched documents,
    including those with null or empty text, get nulls and an empty list. Rows with a null id are dropped,
    rows with the same id are scanned as one document, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    docs = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    index = _build_template_index(
        docs.sparkSession, templates, Fraction(threshold).limit_denominator(10_000)
    )

    matches = _find_candidates(docs, index).select(
        "doc_id", "text_id", F.explode(_find_matches(threshold)).alias("match")
    )
    matches_by_text = matches.groupBy("doc_id", "text_id").agg(
        F.collect_set("match").alias("matches")
    )
    selected_matches = matches_by_text.select(
        "doc_id", F.inline(_drop_overlapping_matches(F.col("matches")))
    )
    sort_key = F.struct("distance", "license", "dice", "passage")
    matches_by_doc = selected_matches.groupBy("doc_id").agg(
        F.min(sort_key).alias("best"), F.collect_set("license").alias("all")
    )
    licenses = F.coalesce(F.array_sort("all"), F.array().cast("array<string>")).alias(
        "licenses"
    )
    scanned = docs.select("doc_id").distinct().join(matches_by_doc, "doc_id", "left")
    return scanned.select(
        "doc_id", "best.license", "best.dice", "best.passage", licenses
    )


def _find_candidates(docs: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return the (region, template) pairs that share enough bigrams for the region to match or contain a match."""
    text = F.col("text")
    regions = (
        docs.filter(_contains_any_bigram(text, index.key_bigrams))
        .select(
            "doc_id",
            F.xxhash64(text).alias("text_id"),
            F.inline(_split_regions(text, index.longest)),
        )
        .filter(_contains_any_bigram(text, index.key_bigrams))
        .withColumn("bigrams", _evaluate_once(_normalized_words(text), _bigrams))
        .withColumn("size", F.size(F.array_distinct("bigrams")))
        .withColumn(
            "known",
            F.array_distinct(
                F.filter("bigrams", lambda bigram: bigram.isin(index.bigrams))
            ),
        )
        .withColumn(
            "size_class",
            F.explode(F.sequence(F.lit(1), F.length(F.bin(F.size("known"))))),
        )
    )
    in_size_bounds = (F.size("known") >= F.col("least")) & (
        F.col("is_block") | (F.col("size") <= F.col("most"))
    )
    has_min_overlap = F.size(F.array_intersect("known", "template")) >= F.col("least")
    return regions.join(index.templates, "size_class").filter(
        in_size_bounds & has_min_overlap
    )


def _split_regions(text: Column, max_passage_words: int) -> Column:
    """Return the full text and its sentences, lines, paragraphs and blocks, each with its word offset."""

    def make_region(offset: Column, part: Column, is_block: bool) -> Column:
        return F.struct(
            offset.alias("offset"),
            part.alias("text"),
            F.lit(is_block).alias("is_block"),
        )

    def build_regions(tokens: Column) -> Column:
        def split_passages(pattern: str) -> Column:
            parts = F.filter(F.split(text, pattern), lambda part: part.rlike(_WORD))
            return F.zip_with(
                _starts(tokens, pattern),
                parts,
                lambda offset, part: make_region(offset, part, False),
            )

        def make_block(offset: Column) -> Column:
            return make_region(
                offset,
                F.array_join(
                    F.slice(tokens, offset + 1, BLOCK_WORDS + max_passage_words), ""
                ),
                True,
            )

        blocks = F.transform(
            F.sequence(F.lit(0), F.size(tokens), F.lit(BLOCK_WORDS)), make_block
        )
        return F.concat(
            F.array(make_region(F.lit(0), text, False)),
            *map(split_passages, _PASSAGE_BREAKS),
            blocks,
        )

    return _evaluate_once(_words_with_separators(text), build_regions)


def _find_matches(threshold: float) -> Column:
    """Return a candidate's passages that reach the threshold.

    Only the top-scoring matches can be reported, so only they include the passage text.
    """
    is_block, text = F.col("is_block"), F.col("text")

    def compute_dice(bigrams: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(bigrams, "template"))
            / (F.size(bigrams) + F.size("template"))
        )

    def score_span(span: Column) -> Column:
        bigrams = F.array_distinct(
            F.slice("bigrams", span.start + 1, span.end - span.start - 1)
        )
        return span.withField("dice", _evaluate_once(bigrams, compute_dice))

    def search_region(tokens: Column) -> Column:
        def make_match(span: Column, best_score: Column) -> Column:
            span_text = F.array_join(
                F.slice(tokens, span.start + 1, span.end - span.start), ""
            )
            passage = F.when(
                is_block, F.regexp_replace(span_text, f"^{_GAP}", "")
            ).otherwise(text)
            return F.struct(
                (-span.dice).alias("distance"),
                (span.start - span.end).alias("shortness"),
                F.col("license"),
                (F.col("offset") + span.start).alias("start"),
                (F.col("offset") + span.end).alias("end"),
                is_block,
                span.dice.alias("dice"),
                F.when(span.dice == best_score, passage).alias("passage"),
            )

        def build_matches(spans: Column) -> Column:
            return _evaluate_once(
                F.array_max(spans.dice),
                lambda best_score: F.transform(
                    spans, lambda span: make_match(span, best_score)
                ),
            )

        full_span = F.array(_span(F.lit(0), F.size("bigrams") + 1))
        spans = F.transform(
            F.when(is_block, _candidate_passages(tokens)).otherwise(full_span),
            score_span,
        )
        return _evaluate_once(
            F.filter(spans, lambda span: span.dice >= threshold), build_matches
        )

    return _evaluate_once(_words_with_separators(text), search_region)


def _candidate_passages(tokens: Column) -> Column:
    """Return a block's windows and paragraph runs with ``least`` or more occurrences of template bigrams."""
    min_overlap = F.col("least")
    width = F.col("width")
    n_words = F.size("bigrams") + 1

    def build_paragraph_spans(boundaries: Column) -> Column:
        def build_spans_from(start: Column) -> Column:
            ends = F.filter(
                boundaries,
                lambda end: (end - start).between(min_overlap + 1, F.col("longest")),
            )
            return F.transform(ends, lambda end: _span(start, end))

        return F.flatten(F.transform(boundaries, build_spans_from))

    def build_candidate_spans(hits: Column) -> Column:
        def is_candidate(span: Column) -> Column:
            span_hits = F.filter(
                hits, lambda hit: hit.between(span.start, span.end - 2)
            )
            return (
                span.start.between(0, BLOCK_WORDS - 1)
                & (span.end <= n_words)
                & (F.size(span_hits) >= min_overlap)
            )

        min_start = F.element_at(hits, min_overlap) + 2 - width
        max_start = F.element_at(hits, -min_overlap)
        windows = F.transform(
            F.sequence(F.least(min_start, max_start), max_start),
            lambda start: _span(start, start + width),
        )
        boundaries = F.array_append(
            _starts(tokens, _PARAGRAPH_BREAK, first=-F.col("offset")), n_words
        )
        return F.filter(
            F.concat(windows, _evaluate_once(boundaries, build_paragraph_spans)),
            is_candidate,
        )

    return _evaluate_once(
        _indices_where(
            F.col("bigrams"), lambda bigram: F.array_contains("template", bigram)
        ),
        build_candidate_spans,
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Drop matches that are at least half covered by a higher-ranked selected match.

    Licenses share wording, so the text of one also matches others with a lower score.
    """

    def append_unless_covered(acc: Column, match: Column) -> Column:
        def covers_half(other: Column) -> Column:
            overlap = F.least(match.end, other.end) - F.greatest(
                match.start, other.start
            )
            return 2 * overlap >= match.end - match.start

        return F.when(F.exists(acc, covers_half), acc).otherwise(
            F.concat(acc, F.array(match))
        )

    return F.aggregate(
        F.sort_array(matches), F.slice(matches, 1, 0), append_unless_covered
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than at each reference."""
    return F.transform(F.array(value), lambda item: func(item))[0]


def _indices_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.filter(
        F.transform(items, lambda item, index: F.when(predicate(item), index)),
        F.isnotnull,
    )


def _starts(tokens: Column, pattern: str, first: Column | int = 0) -> Column:
    """Return passage start indices: ``first`` and the index of each token containing the delimiter ``pattern``.

    ``first`` is the index of the text's first word, and is negative if that word precedes ``tokens``.
    """
    return F.array_union(
        F.array(F.lit(first)),
        _indices_where(tokens, lambda token: token.rlike(pattern)),
    )


def _words_with_separators(text: Column) -> Column:
    """Split the text into tokens, each an unnormalised word with its leading separator."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_GAP}{_WORD}"), 0)


def _normalized_words(text: Column) -> Column:
    # Lowercasing a dotted capital I appends a combining mark, which would split one token into two words.
    lowercased = F.lower(F.replace(text, F.lit("İ"), F.lit("I")))
    return F.regexp_extract_all(
        F.replace(lowercased, F.lit("licenc"), F.lit("licens")), F.lit(_WORD), 0
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.filter(
        F.zip_with(words, next_words, lambda a, b: F.concat(a, F.lit(" "), b)),
        F.isnotnull,
    )


def _contains_any_bigram(text: Column, bigrams: Sequence[str]) -> Column:
    """Check whether the text contains any of ``bigrams``, building a bigram only when its first word matches."""
    first_words = sorted({bigram.partition(" ")[0] for bigram in bigrams})

    def has_match(words: Column) -> Column:
        def starts_bigram(word: Column, index: Column) -> Column:
            return word.isin(first_words) & F.concat(
                word, F.lit(" "), F.get(words, index + 1)
            ).isin(bigrams)

        return F.size(F.filter(words, starts_bigram)) > 0

    # Wrap the words in a single-element array so the text is tokenised once rather than at each reference.
    return F.exists(F.array(_normalized_words(text)), has_match)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: Fraction
) -> _TemplateIndex:
    """Index the templates and their size bounds, using the bit length of ``least`` as the join key.

    A match shares ``least`` or more of a template's bigrams, so it must contain one of any ``size - least + 1``
    of them. The longest tend to be rare and serve as prefilter keys: a text with none is not split into passages.
    A match has at most ``most`` distinct bigrams, and the same ratio limits a paragraph run to ``longest`` words.
    """
    templates_df = create_local_dataframe(
        spark, list(templates), "license string, text string"
    ).withColumn("text", _normalized_words(F.col("text")))
    template_rows = templates_df.select(
        "license", F.size("text"), F.array_distinct(_bigrams(F.col("text")))
    ).collect()
    index_rows = []
    key_bigrams = set()
    all_bigrams = set()
    max_passage_words = 0
    max_size_ratio = (2 - threshold) / threshold
    for license_id, width, bigrams in template_rows:
        if not bigrams:
            raise ValueError(f"A template of {license_id} has fewer than two words")
        min_overlap = math.ceil(len(bigrams) / max_size_ratio)
        max_bigrams = math.floor(len(bigrams) * max_size_ratio)
        max_words = math.floor(width * max_size_ratio)
        index_rows.append(
            (
                min_overlap.bit_length(),
                min_overlap,
                max_bigrams,
                width,
                max_words,
                license_id,
                bigrams,
            )
        )
        key_bigrams.update(sorted(bigrams, key=len)[min_overlap - 1 :])
        all_bigrams.update(bigrams)
        max_passage_words = max(max_passage_words, max_words)
    size_bytes = sum(len(repr(row).encode()) for row in index_rows)
    index_df = broadcast_if_small(
        create_local_dataframe(spark, index_rows, _TEMPLATE_INDEX_SCHEMA), size_bytes
    )
    return _TemplateIndex(
        index_df, sorted(key_bigrams), sorted(all_bigrams), max_passage_words
    )
