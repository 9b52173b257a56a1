"""Tests for the Jaccard join against an all-pairs baseline, plus signature and connected component unit tests."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shutterwatch.llm import queries
from shutterwatch.llm.components import connected_components
from shutterwatch.llm.jaccard import JaccardJoin
from shutterwatch.llm.partenum import PartEnum
from shutterwatch.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import collect_as_dict


def groups(result):
    return collect_as_dict(result, "doc_id", "n_shingles", "component_id")


def test_job_matches_brute_force(spark, small_dir):
    assert groups(
        queries.jaccard_groups(spark, small_dir)
    ) == brute_force.find_jaccard_groups(read_texts(small_dir), 3, 0.9)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.sampled_from(["0.3", "0.8", "0.9", "1"]),
    st.integers(1, 700),
    st.floats(0, 1),
    st.integers(1, 3),
)
def test_sets_at_threshold_share_required_signatures(
    threshold, n_common, split_fraction, skew
):
    n_different = int(n_common / Fraction(threshold)) - n_common
    common = np.random.default_rng(n_common).integers(0, 1 << 64, n_common, np.uint64)
    # Evenly spaced differences cause more signature mismatches than random ones.
    different = np.array(
        [(n << 64) // (n_different * skew) for n in range(n_different)], np.uint64
    )
    sets = [
        np.concatenate([common, exclusive])
        for exclusive in np.split(different, [int(split_fraction * n_different)])
    ]
    scheme = PartEnum(float(threshold))
    keys, set_indices = scheme.signatures(sets)
    n_shared = np.bincount(
        np.intersect1d(keys[set_indices == 0], keys[set_indices == 1]).astype(int) % 2,
        minlength=2,
    )
    n_required = scheme.needed(np.array([len(shingles) for shingles in sets]))
    assert ((n_shared >= n_required) & (n_required >= 1)).all(axis=0).any()


def test_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:90]).upper(),
        3: " ".join(words[11:]),
        4: "\n".join(words[::-1]),
    }
    result = JaccardJoin(documents(spark, texts), 1, 0.9).groups()
    assert collect_as_dict(result, "doc_id", "component_id", "copy_of") == {
        1: (1, 1),
        2: (1, 2),
        3: (3, 3),
        4: (1, 1),
    }


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"),
    [(3, 0.9, 3000), (5, 0.8, 1000), (5, 0.8, 1 << 18)],
)
def test_finds_all_pairs_in_large_group_of_borderline_duplicates(
    spark, monkeypatch, width, threshold, block_shingles
):
    monkeypatch.setattr("shutterwatch.llm.words.CHUNK_BYTES", 5000)
    original = generate_text(0, 150)
    chain = [generate_text(1, 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    borderline = [replace_random_words(original, n, 1 + n % 5) for n in range(120)]
    near_duplicates = [
        replace_random_words(text, 1000 + n, 1)
        for n, text in enumerate(borderline[::3])
    ]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(n, n % 30)}" for n in range(100, 170)
    ]
    all_texts = [*chain, *borderline, *near_duplicates, *boilerplate, *[original] * 100]
    random.Random(5).shuffle(all_texts)
    texts = dict(enumerate(all_texts))
    join = JaccardJoin(documents(spark, texts), width, threshold, block_shingles)
    assert groups(join.groups()) == brute_force.find_jaccard_groups(
        texts, width, threshold
    )
    distinct = {all_texts.index(text): text for text in all_texts}
    assert sorted(map(tuple, join.links().collect())) == sorted(
        brute_force.find_jaccard_pairs(distinct, width, threshold)
    )


def test_small_sets_with_small_vocabulary(spark, several_shuffles):
    rng = random.Random(3)
    texts = {
        n: " ".join(rng.sample("abcdefghijklmnopqrst", rng.randrange(1, 14)))
        for n in range(300)
    }
    result = JaccardJoin(documents(spark, texts), 1, 0.7, block_shingles=600).groups()
    assert groups(result) == brute_force.find_jaccard_groups(texts, 1, 0.7)


def test_handles_dirty_rows_and_very_long_texts(spark):
    long_text = generate_text(1, 150_000)
    texts = dict(
        enumerate(
            [
                long_text,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                replace_random_words(long_text, 1, 1000),
            ],
            start=-3,
        )
    )
    docs = make_dirty_documents(spark, texts)
    expected = brute_force.find_jaccard_groups(texts, 5, 0.8)
    join = JaccardJoin(docs)
    assert groups(join.groups()) == expected
    deduplicated = join.first_of_each_group()
    assert deduplicated.columns == docs.columns
    assert collect_as_dict(deduplicated, "doc_id", "text") == {
        root: texts[root] for _, root in expected.values()
    }


def test_connected_components_of_paths_cycles_and_star_graph(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (999, 500),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(220)
    ]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        create_local_dataframe(spark, edges, "node long, root long")
    )
    assert collect_as_dict(result, "node", "root") == {
        node: root for node, root in roots.items() if node != root
    }
