"""Test suffix arrays and benchmark matching against brute-force references. The benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shutterwatch.llm import decontamination, queries
from shutterwatch.llm.suffix_array import build_suffix_array, find_ranges
from shutterwatch.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import collect_as_dict


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def collect_contamination(result_df):
    return collect_as_dict(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=80),
    st.lists(st.integers(-1, 2), min_size=1, max_size=5),
)
def test_suffix_array_is_sorted_and_finds_all_occurrences(text, query):
    symbols = [*text, 3]
    suffixes = build_suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    (low,), (high,) = find_ranges(
        np.array(symbols),
        suffixes,
        np.array(query),
        np.array([0]),
        np.array([len(query)]),
    )
    assert sorted(suffixes[low:high]) == [
        n for n in range(len(text)) if text[n : n + len(query)] == query
    ]


def test_benchmark_contamination_matches_brute_force(spark, small_dir):
    expected = brute_force.compute_contamination(
        read_texts(small_dir), read_texts(small_dir, "benchmark", "item_id").items()
    )
    result_df = queries.benchmark_contamination(spark, small_dir)
    assert collect_as_dict(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    ) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            is_contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, is_contaminated) in expected.items()
    }


def test_reports_maximal_matches_with_offsets(spark):
    docs_df = documents(
        spark, {1: "x B, c-d E y c d e f", 2: "b c", 3: "d e"}, partitions=1
    )
    result_df = decontamination.find_contamination(
        docs_df, benchmark(spark, [(7, "a b c d e f")]), window_words=3
    )
    actual = {
        doc_id: [tuple(match.values()) for match in matches]
        for doc_id, matches in collect_as_dict(result_df, "doc_id", "matches").items()
    }
    assert actual == {1: [(1, 4, "7", 1), (6, 4, "7", 2)], 2: [], 3: []}


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(0, 13)
    docs_df = documents(
        spark,
        {1: f"{item} {generate_text(1, 247)}", 2: f"{item} {generate_text(2, 248)}"},
    )
    assert list(
        collect_as_dict(
            decontamination.drop_contaminated(docs_df, benchmark(spark, [(1, item)])),
            "doc_id",
            "text",
        )
    ) == [2]


@pytest.mark.parametrize("part_bytes", [150, 1 << 20])
def test_finds_dense_random_matches_with_one_or_many_benchmark_partitions(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr("shutterwatch.llm.words.CHUNK_BYTES", 700)
    rng = random.Random(4)
    texts = {n: " ".join(rng.choices("abc", k=rng.randrange(70))) for n in range(100)}
    items = [
        (n % 15, " ".join(rng.choices("abc", k=rng.randrange(4, 16))))
        for n in range(20)
    ]
    docs_df = documents(spark, texts)
    result_df = decontamination.find_contamination(
        docs_df, benchmark(spark, items), 6, part_bytes=part_bytes
    )
    assert collect_contamination(result_df) == brute_force.compute_contamination(
        texts, items, 6
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    texts = dict(
        enumerate(
            [
                f"{generate_text(1, 200_000)} {generate_text(2, 20)}",
                *EDGE_CASE_TEXTS,
                "same " * 30_000,
            ]
        )
    )
    items = [
        (2, generate_text(2, 20)),
        (2, generate_text(2, 20)),
        (None, "two"),
        (9, "same " * 60),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    docs_df = make_dirty_documents(spark, texts)
    expected = brute_force.compute_contamination(texts, items)
    assert (
        collect_contamination(
            decontamination.find_contamination(docs_df, benchmark(spark, items))
        )
        == expected
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, []))
    assert (clean_df.columns, collect_as_dict(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        texts,
    )
