"""Tests that sequence packing is valid, includes each token exactly once, and is close to the lower bound."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shutterwatch.llm import packing, queries
from shutterwatch.llm.packing_plan import plan_packing
from shutterwatch.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import collect_as_dict, records

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def count_valid_sequences(placements, capacity):
    """Check (sequence, offset, length) tuples for gaps, overlaps and overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, n_groups=packing.N_GROUPS):
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    plan = plan_packing(
        np.bincount(lengths, minlength=capacity + 1), n_groups, capacity // 5
    )
    sequences, offsets = plan.place(np.arange(len(lengths)), lengths)
    placements = zip(sequences.tolist(), offsets.tolist(), lengths.tolist())
    assert count_valid_sequences(placements, capacity) == plan.n_sequences
    return plan.n_sequences


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)), st.integers(1, 20))
def test_packing_is_valid_for_any_histogram(counts, n_groups):
    count_planned_sequences(
        [length for length, count in counts.items() for _ in range(count)], 40, n_groups
    )


def test_configurations_find_optimum_missed_by_best_fit():
    # Best-fit decreasing needs 1,100 sequences for this input.
    assert (
        count_planned_sequences(
            [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, 100, n_groups=5
        )
        == 900
    )


def test_document_lengths_pack_within_half_percent_of_lower_bound():
    lengths = (
        np.random.default_rng(1).lognormal(6.4, 0.9, 100_000).astype(int) % 2048 + 1
    )
    assert count_planned_sequences(lengths, 2048) <= 1.005 * lengths.sum() / 2048


def test_plan_size_is_bounded_for_large_corpus():
    histogram = np.append(0, np.random.default_rng(2).integers(1, 10**9, 2048))
    assert len(plan_packing(histogram, packing.N_GROUPS, 256).first_rank) < 20 * 2048


def test_job_packs_each_token_exactly_once(spark, small_dir):
    ids = brute_force.encode_texts(read_texts(small_dir), WORD_LEVEL_TOKENIZER, 0)
    rows = records(queries.packed_pieces(spark, small_dir))
    assert sorted(
        (r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows
    ) == [
        (
            doc_id,
            piece,
            start,
            len(ids[doc_id][start:][:2048]),
            brute_force.ids_crc32(ids[doc_id][start:][:2048]),
        )
        for doc_id in sorted(ids)
        for piece, start in enumerate(range(0, len(ids[doc_id]), 2048))
    ]
    n_sequences = count_valid_sequences(
        [(r["sequence_id"], r["offset"], r["length"]) for r in rows], 2048
    )
    assert n_sequences <= 1.01 * math.ceil(sum(map(len, ids.values())) / 2048)


def test_dirty_rows_round_trip_through_sequences(spark):
    texts = dict(
        enumerate(
            [
                generate_text(0, 30_000),
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                *["tied lengths"] * 200,
            ]
        )
    )
    pieces = packing.tokenize_and_split(
        make_dirty_documents(spark, texts),
        resolve_tokenizer_path(WORD_LEVEL_TOKENIZER),
        0,
        capacity=64,
    )
    packed = packing.pack_pieces(
        pieces.withColumns({"offset": F.lit("old"), "rank": F.lit(-1)}), capacity=64
    )
    sequences = collect_as_dict(packing.build_sequences(packed), "sequence_id", "ids")
    restored = defaultdict(list)
    rows = sorted(records(packed), key=lambda row: (row["doc_id"], row["piece"]))
    for row in rows:
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")
        restored[row["doc_id"]] += ids[row["offset"] :][: row["length"]].tolist()
    assert restored == brute_force.encode_texts(texts, WORD_LEVEL_TOKENIZER, 0)

    repacked_rows = records(packing.pack_pieces(packed.repartition(5), capacity=64))
    assert sorted(repacked_rows, key=lambda row: (row["doc_id"], row["piece"])) == rows


@pytest.mark.parametrize("length", ["0", "65", "NULL"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 64"):
        packing.pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, int({length}) AS length"),
            capacity=64,
        )
