"""Packs tokenised documents into training sequences, splitting only those that exceed the sequence capacity.

A single packing plan is computed for the whole corpus from a histogram of piece lengths (see
``packing_plan``). Pieces are then ranked by a distributed sort, and each rank maps to a sequence and offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterwatch.llm.arrays import concat_ranges, parent_row_indices, struct_array
from shutterwatch.llm.frames import select_id_and_text, deduplicate_by_doc_id, stored
from shutterwatch.llm.packing_plan import plan_packing
from shutterwatch.llm.tokenizing import TextEncoder, ids_to_binary_array
from shutterwatch.llm.words import text_chunks
from shutterwatch.operators.ranking import rank_all

CAPACITY = 2048
N_GROUPS = 256
SMALL_PIECE_RATIOS = (1 / 5, 1 / 4, 1 / 3, 2 / 5)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (binary, four little-endian bytes per token id). Null or empty text yields one piece containing only ``end_id``.
    Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenize_batches = partial(
        _tokenize_and_split_batches,
        encoder=TextEncoder(docs.sparkSession, tokenizer_path, end_id),
        capacity=capacity,
    )
    return select_id_and_text(deduplicate_by_doc_id(docs)).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    n_groups: int = N_GROUPS,
    small_piece_ratios: Sequence[float] = SMALL_PIECE_RATIOS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Small pieces, up to a given ratio of the capacity,
    are placed by best fit; larger ones are rounded up in ``n_groups`` groups. The best ratio depends on the
    lengths, so each of ``small_piece_ratios`` is tried and the plan with the fewest sequences is used.
    Ties in length are broken by ``doc_id`` and ``piece``, so the result does not depend on the
    partitioning. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Empty input yields empty output. A length that is null or outside 1 to ``capacity`` raises ``ValueError``.
    """
    rows = stored(pieces.select(F.struct("*").alias("row")))
    length = F.col("row.length").cast("long")
    histogram = np.zeros(capacity + 1, np.int64)
    for valid_length, count in (
        rows.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    ):
        if valid_length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[valid_length] = count
    plans = (
        plan_packing(histogram, n_groups, int(capacity * ratio))
        for ratio in small_piece_ratios
    )
    best_plan = min(plans, key=lambda plan: plan.n_sequences)

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        sequence_id, offset = best_plan.place(ranks.to_numpy(), lengths.to_numpy())
        return struct_array(sequence_id=sequence_id, offset=offset)

    ranked, _ = rank_all(
        rows, [length.desc(), "row.doc_id", "row.piece"], "rank", start=0
    )
    input_row = F.col("row").dropFields("sequence_id", "offset")
    return ranked.select(
        input_row.alias("row"), assign_positions("rank", length).alias("at")
    ).select("row.*", "at.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        token_ids, offsets = encoder.encode(chunk["text"])
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc_indices = parent_row_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": ids_to_binary_array(token_ids, lengths),
            }
        )
