"""Substring deduplication using fixed-size anchor blocks.

A word is removed if it falls in a window of ``min_words`` words that also occurs in a document with
a smaller ``doc_id``. Words are delimited by ASCII whitespace and compared without normalization.

1. Index each document by non-overlapping blocks of half a window, so that every window contains
   a full block. Probe the index with the rolling block at every word position.
2. Expand each hit in both directions into the surrounding candidate windows. Group identical windows
   and mark all but the earliest document's as duplicates. Hits are never joined pairwise, so the cost
   is linear rather than quadratic in the number of documents that share a passage.
3. Merge overlapping duplicate windows into maximal spans and remove them.

Windows are compared by 64-bit fingerprint within buckets of about a million, assigned by a second
hash. The false match probability is therefore below 1e-13 per window, regardless of corpus size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.llm.arrays import (
    KeyGroups,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    run_start_mask,
    struct_array,
    window_hashes,
)
from shutterwatch.llm.exchange import Entries, MatchSpec, find_matching_entries
from shutterwatch.llm.frames import (
    select_id_and_text,
    deduplicate_by_doc_id,
    prefilter_by_doc_id,
    stored,
)
from shutterwatch.llm.words import Words, chunk_slices, string_array

MIN_WORDS = 50

# A block hash collision only produces extra candidate windows, so a short fingerprint is enough.
_PROBE_FIELDS = {"key": np.int32, "doc_id": np.int64, "position": np.int32}
_WINDOW_FIELDS = {"key": np.int64, "doc_id": np.int64, "position": np.int32}
_DEDUP_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, length: long>>, text string"


def deduplicate_substrings(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_removed``, removed word ``spans`` and remaining ``text``.

    Duplicates are detected on the original input, and repeats within a single document are kept. Each span is
    removed with its trailing whitespace; all other text is unchanged. A null text has no words and stays null.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    docs = select_id_and_text(deduplicate_by_doc_id(docs))
    with_positions = docs.join(
        find_duplicate_windows(docs, min_words), "doc_id", "left"
    )
    return with_positions.select(
        "doc_id", _remove_windows(F.col("text"), min_words).alias("cut")
    ).select("doc_id", "cut.*")


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_substrings`, preserving all other columns of ``docs``."""
    docs = deduplicate_by_doc_id(docs)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    with_positions = rows.join(
        find_duplicate_windows(select_id_and_text(docs), min_words), "doc_id", "left"
    )
    deduplicated_row = F.col("row").withField(
        "text", _remove_windows(F.col("row.text").cast("string"), min_words)["text"]
    )
    return with_positions.select(deduplicated_row.alias("row")).select("row.*")


def find_duplicate_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the start ``positions`` of duplicate windows for each document that overlaps an earlier one."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    block = (min_words + 1) // 2
    # Estimate the word count: prose averages about six bytes per word, and the worst case is two.
    n_probes = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    probe_spec = MatchSpec(
        _PROBE_FIELDS,
        partial(_prune_probes, block=block),
        partial(_is_probe_hit, block=block),
    )
    hits = _collect_positions(
        find_matching_entries(
            docs, partial(_extract_probes, block=block), probe_spec, n_probes
        )
    )
    n_windows = min(
        n_probes, block * (hits.agg(F.sum(F.size("positions"))).first()[0] or 0)
    )
    extract_windows = partial(_extract_candidate_windows, block=block, width=min_words)
    window_spec = MatchSpec(_WINDOW_FIELDS, _prune_windows, _is_duplicate_window)
    return _collect_positions(
        find_matching_entries(
            prefilter_by_doc_id(docs, hits).join(hits, "doc_id"),
            extract_windows,
            window_spec,
            n_windows,
        )
    )


def _collect_positions(entries: DataFrame) -> DataFrame:
    return stored(
        entries.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"))
    )


def _extract_probes(chunk: pa.RecordBatch, block: int) -> Entries:
    """Return a probe for every rolling block. Probes at multiples of the block length also serve as the index."""
    words = Words(chunk["text"])
    text_idx, starts = words.windows(block)
    keys = window_hashes(words.hashes(), block)[starts]
    doc_ids = chunk["doc_id"].to_numpy()[text_idx]
    return {
        "route": keys,
        "key": keys,
        "doc_id": doc_ids,
        "position": starts - words.offsets[text_idx],
    }


def _prune_probes(
    probes: Entries, groups: KeyGroups, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Mark blocks shared by several local documents as hits, and keep one probe for each, preferring an indexed one."""
    is_shared = groups.differ(probes["doc_id"])
    return is_shared, ~is_shared | groups.one_each(probes["position"] % block == 0)


def _is_probe_hit(probes: Entries, groups: KeyGroups, block: int) -> np.ndarray:
    """Flag probes whose key matches an indexed block and occurs in more than one document."""
    return groups.any(probes["position"] % block == 0) & groups.differ(probes["doc_id"])


def _extract_candidate_windows(
    chunk: pa.RecordBatch, block: int, width: int
) -> Entries:
    """Return the windows that start less than one block before a hit.

    In the indexed document, the hit is the first full block of each of these windows.
    """
    words = Words(chunk["text"])
    hit_text_idx, hit_positions = _flatten_positions(chunk["positions"])
    lookback = np.minimum(hit_positions, block - 1)
    is_candidate = words.covered(
        words.offsets[hit_text_idx] + hit_positions - lookback, lookback + 1
    )
    text_idx, starts = words.windows(width)
    text_idx = text_idx[is_candidate[starts]]
    starts = starts[is_candidate[starts]]
    hashes = words.hashes()
    return {
        "route": window_hashes(mix64(hashes), width)[starts],
        "key": window_hashes(hashes, width)[starts],
        "doc_id": chunk["doc_id"].to_numpy()[text_idx],
        "position": starts - words.offsets[text_idx],
    }


def _prune_windows(
    windows: Entries, groups: KeyGroups
) -> tuple[np.ndarray, np.ndarray]:
    is_duplicate = _is_duplicate_window(windows, groups)
    return is_duplicate, ~is_duplicate


def _is_duplicate_window(windows: Entries, groups: KeyGroups) -> np.ndarray:
    return windows["doc_id"] > groups.least(windows["doc_id"])


def _flatten_positions(positions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    return parent_row_indices(counts), positions.flatten().to_numpy()


def _remove_windows(text: Column, width: int) -> Column:
    @F.arrow_udf(_DEDUP_SCHEMA)
    def remove_windows_from_batch(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows_from_chunk(texts[rows], positions[rows], width)
                for rows in chunk_slices(texts)
            ]
        )

    return remove_windows_from_batch(text, F.col("positions"))


def _remove_windows_from_chunk(
    texts: pa.Array, positions: pa.ListArray, width: int
) -> pa.StructArray:
    words = Words(texts)
    text_idx, window_starts = _flatten_positions(positions)
    is_removed = words.covered(words.offsets[text_idx] + window_starts, width)
    removed_idx = np.flatnonzero(is_removed)
    removed_text_idx = parent_row_indices(words.counts)[removed_idx]
    run_starts = np.flatnonzero(
        run_start_mask(removed_text_idx, removed_idx - np.arange(len(removed_idx)))
    )
    span_text_idx = removed_text_idx[run_starts]
    span_starts = removed_idx[run_starts]
    span_lengths = np.diff(run_starts, append=len(removed_idx))

    next_word_offsets = np.append(words.starts, len(words.data))[
        span_starts + span_lengths
    ]
    span_bytes = (
        np.minimum(next_word_offsets, words.text_offsets[span_text_idx + 1])
        - words.starts[span_starts]
    )
    n_spans = np.bincount(span_text_idx, minlength=len(texts))
    output_offsets = (
        words.text_offsets - lengths_to_offsets(span_bytes)[lengths_to_offsets(n_spans)]
    )
    output_texts = string_array(
        np.delete(words.data, concat_ranges(words.starts[span_starts], span_bytes)),
        output_offsets,
    )
    return struct_array(
        n_words=words.counts,
        n_removed=words.count_per_text(is_removed),
        spans=list_array(
            n_spans,
            struct_array(
                start=span_starts - words.offsets[span_text_idx], length=span_lengths
            ),
        ),
        text=pc.if_else(texts.is_valid(), output_texts.cast(texts.type), texts),
    )
