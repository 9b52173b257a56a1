"""Tests for substring deduplication against a brute-force baseline."""

import random

import pytest

from shutterwatch.llm import queries, substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import collect_as_dict


def assert_matches_brute_force(result, texts, width):
    actual = collect_as_dict(result, "doc_id", "n_words", "n_removed", "text")
    assert actual.keys() == texts.keys()
    for doc_id, expected_words in brute_force.substring_dedup(texts, width).items():
        n_words, n_removed, text = actual[doc_id]
        assert n_words == len(brute_force.words(texts[doc_id]))
        assert (n_removed, brute_force.words(text)) == (
            n_words - len(expected_words),
            expected_words,
        )


def test_job_matches_brute_force(spark, small_dir):
    actual = collect_as_dict(
        queries.substring_dedup(spark, small_dir),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    expected = brute_force.substring_dedup(read_texts(small_dir))
    assert {
        doc_id: (n_words - n_removed, digest)
        for doc_id, (n_words, n_removed, digest) in actual.items()
    } == {
        doc_id: (len(words), brute_force.sha256(" ".join(words)))
        for doc_id, words in expected.items()
    }


@pytest.mark.parametrize("chunk_bytes", [1, 1 << 20])
def test_removes_only_full_window_duplicates_at_any_offset(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr("shutterwatch.llm.words.CHUNK_BYTES", chunk_bytes)
    texts = {}
    for offset in range(27):
        for size in (49, 50):
            passage, doc_id = generate_text(f"{offset} {size}", size), len(texts)
            texts[doc_id] = f"{'x ' * offset}{passage}{' x' * (offset % 2)}"
            texts[doc_id + 1] = (
                f"{'y ' * (offset * 7 % 31)}{passage}{' y' * (offset % 3)}"
            )
    result = substrings.deduplicate_substrings(documents(spark, texts))
    assert collect_as_dict(result, "doc_id", "n_removed") == {
        doc_id: 50 * (doc_id % 4 == 3) for doc_id in texts
    }


@pytest.mark.parametrize(
    ("width", "alphabet"),
    [(1, "abcdefghijklmnop"), (4, "abcde"), (9, "ab"), (12, "ab")],
)
def test_random_texts_with_many_duplicate_substrings(
    spark, several_shuffles, width, alphabet
):
    rng = random.Random(width)
    texts = {
        n - 40: " ".join(rng.choices(alphabet, k=rng.randrange(60))) for n in range(120)
    }
    assert_matches_brute_force(
        substrings.deduplicate_substrings(documents(spark, texts), width), texts, width
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    texts = {
        1: "a b c d e\nf g h",
        2: " X\n\na  b c\td e Y\n f g h ",
        3: "p q r p q r",
        4: None,
    }
    result = collect_as_dict(
        substrings.deduplicate_substrings(documents(spark, texts), 3),
        "doc_id",
        "spans",
        "text",
    )
    assert result[2] == (
        [{"start": 1, "length": 5}, {"start": 7, "length": 3}],
        " X\n\nY\n ",
    )
    assert all(result[doc_id] == ([], texts[doc_id]) for doc_id in (1, 3, 4))


def test_handles_dirty_rows_very_long_text_and_frequent_passage(spark):
    long_text = generate_text(1, 200_000)
    passage = generate_text(2, 70)
    short_texts = [
        f"{generate_text(n, n % 40)} {passage if n % 3 == 0 else ''}"
        for n in range(10, 400)
    ]
    texts = dict(
        enumerate(
            [
                long_text,
                *EDGE_CASE_TEXTS,
                *short_texts,
                f"start {long_text} end",
                "la " * 300,
                "la " * 80,
            ]
        )
    )
    docs = make_dirty_documents(spark, texts)
    result = substrings.deduplicate_substrings(docs)
    assert_matches_brute_force(result, texts, 50)
    deduplicated = substrings.remove_duplicate_substrings(docs)
    assert deduplicated.columns == docs.columns
    assert collect_as_dict(deduplicated, "doc_id", "text") == collect_as_dict(
        result, "doc_id", "text"
    )
    assert list(deduplicated.select(CLASHING_COLUMNS).first()) == CLASHING_COLUMNS
