"""Benchmark decontamination with suffix arrays over the training text.

Each task builds a word-level suffix array for one shard of documents at a time and looks up
every suffix of every benchmark item by binary search. Matches that span a full window are
extended in both directions, which yields the maximal verbatim matches and their positions.
The search does not shuffle the corpus: the benchmark is broadcast in partitions of bounded
size, with one pass over the corpus per partition.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.llm.arrays import (
    bounded_slices,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    struct_array,
)
from shutterwatch.llm.frames import select_id_and_text, deduplicate_by_doc_id, stored
from shutterwatch.llm.suffix_array import build_suffix_array, find_ranges
from shutterwatch.llm.words import NON_ALPHANUMERIC, Words, text_chunks

WINDOW_WORDS = 13
MIN_OVERLAP_RATIO = 0.05
PARTITION_BYTES = 8 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20
_NO_WORD = -1
_MATCH_SCHEMA = """doc_id long, n_words long,
    matches array<struct<start: long, length: long, item_id: string, item_start: long>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_overlap: float = MIN_OVERLAP_RATIO,
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``n_hit``, ``item_ids`` and ``contaminated`` for each document.

    ``benchmark`` needs ``item_id`` and ``text`` columns. A match is a maximal word sequence shared by
    a document and an item that is at least ``window_words`` long or spans the whole item. ``n_hit``
    counts the words covered by matches. A document is contaminated if ``n_hit`` is positive and at
    least ``min_overlap * n_words``. ``item_ids`` lists the distinct matched item ids, sorted as strings.

    Null text is treated as empty in both inputs. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``. Documents with a null id are dropped, the rest are deduplicated by id,
    and other columns are ignored.
    """
    return _compute_contamination(
        select_id_and_text(deduplicate_by_doc_id(docs)),
        benchmark,
        window_words,
        min_overlap,
        part_bytes,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_overlap: float = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    report_df = _compute_contamination(
        select_id_and_text(docs), benchmark, window_words, min_overlap, PARTITION_BYTES
    )
    flagged_ids = stored(report_df.filter("contaminated").select("doc_id"))
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(flagged_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_overlap: float,
    part_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("window_words must be at least 1")
    partial_dfs = []
    for partition in _partition_benchmark(benchmark, part_bytes):
        items = docs.sparkSession.sparkContext.broadcast(partition)
        partial_dfs.append(
            stored(
                docs.mapInArrow(
                    partial(_search_shards, items=items, window=window), _MATCH_SCHEMA
                )
            )
        )
        items.destroy()
    matches = F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
    matches_df = (
        reduce(DataFrame.unionByName, partial_dfs)
        .groupBy("doc_id", "n_words")
        .agg(matches)
    )
    numerator, denominator = (
        Fraction(min_overlap).limit_denominator(10_000).as_integer_ratio()
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    return matches_df.withColumns(
        {"n_hit": _count_covered_words(F.col("matches")), "item_ids": item_ids}
    ).withColumn(
        "contaminated",
        (F.col("n_hit") > 0)
        & (F.col("n_hit") * denominator >= F.col("n_words") * numerator),
    )


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct benchmark items into Arrow tables of roughly ``part_bytes`` each."""
    items = stored(
        benchmark.select(
            F.col("item_id").cast("string"), F.col("text").cast("string")
        ).distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_partitions = total_bytes // part_bytes + 1
    for partition_id in range(n_partitions):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions)) == partition_id
        ).toArrow()


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by matches, which must be sorted by start position and may overlap."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(n_covered.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]


class _EncodedTexts:
    """Texts dictionary-encoded into one array of word codes, with a unique sentinel after each text."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, NON_ALPHANUMERIC, lower_case=True)
        codes, self.vocabulary = words.encode()
        self.counts = words.counts
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.codes = np.insert(
            codes, words.offsets[1:], len(self.vocabulary) + np.arange(len(texts))
        )

    def in_codes_of(self, other: _EncodedTexts) -> np.ndarray:
        """Re-encode with the vocabulary of ``other``. Sentinels and out-of-vocabulary words never match."""
        source_codes = (
            pc.index_in(other.vocabulary, self.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        code_map = np.full(len(self.vocabulary) + len(self.counts), _NO_WORD)
        code_map[source_codes[source_codes != _NO_WORD]] = np.flatnonzero(
            source_codes != _NO_WORD
        )
        return code_map[self.codes]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in the code array to a text index and an offset within that text."""
        text_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return text_idx, positions - self.offsets[text_idx]


def _search_shards(
    batches: Iterator[pa.RecordBatch], items: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    benchmark = _EncodedTexts(items.value["text"].combine_chunks())
    item_ids = items.value["item_id"].combine_chunks()
    for chunk in text_chunks(batches):
        shard = _EncodedTexts(chunk["text"])
        shard_pos, benchmark_pos, length = _find_maximal_matches(
            shard, benchmark, window
        )
        (doc_idx, start), (item_idx, item_start) = shard.locate(
            shard_pos
        ), benchmark.locate(benchmark_pos)
        matches = struct_array(
            start=start,
            length=length,
            item_id=item_ids.take(item_idx),
            item_start=item_start,
        )
        matches_per_doc = list_array(
            np.bincount(doc_idx, minlength=len(chunk)), matches
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": shard.counts,
                "matches": matches_per_doc,
            }
        )


def _find_maximal_matches(
    shard: _EncodedTexts, benchmark: _EncodedTexts, window: int
) -> np.ndarray:
    """Return the maximal matches as three rows: shard position (ascending), benchmark position and length."""
    query = benchmark.in_codes_of(shard)
    suffixes = build_suffix_array(shard.codes)
    n_windows = np.maximum(benchmark.counts - window + 1, benchmark.counts > 0)
    starts = concat_ranges(benchmark.offsets[:-1], n_windows)
    widths = np.minimum(benchmark.counts, window)[parent_row_indices(n_windows)]
    low, high = find_ranges(shard.codes, suffixes, query, starts, widths)

    start_batches = [np.empty((2, 0), np.int64)]
    end_batches = [np.empty((2, 0), np.int64)]
    for batch in bounded_slices(high - low, _OCCURRENCE_BATCH_SIZE):
        counts = high[batch] - low[batch]
        hit_starts = np.stack(
            [
                suffixes[concat_ranges(low[batch], counts)],
                np.repeat(starts[batch], counts),
            ]
        )
        hit_ends = hit_starts + np.repeat(widths[batch], counts)
        start_batches.append(
            hit_starts[:, shard.codes[hit_starts[0] - 1] != query[hit_starts[1] - 1]]
        )
        end_batches.append(hit_ends[:, shard.codes[hit_ends[0]] != query[hit_ends[1]]])

    # Match starts and ends alternate within each shard/benchmark alignment, so sorting pairs them up.
    match_starts, match_ends = (
        _sort_by_alignment(np.concatenate(batches, axis=1))
        for batches in (start_batches, end_batches)
    )
    return np.vstack([match_starts, match_ends[0] - match_starts[0]])[
        :, np.argsort(match_starts[0])
    ]


def _sort_by_alignment(positions: np.ndarray) -> np.ndarray:
    return positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]
