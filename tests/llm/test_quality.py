"""Tests for quality metrics against a brute-force baseline, and for filtering synthetic clean and low-quality text."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shutterwatch.llm import quality, queries
from shutterwatch.llm.text_statistics import jensen_shannon_distance
from shutterwatch.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    STOPWORDS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import get_final_plan, collect_as_dict

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LOW_QUALITY_TEXTS = {
    "shouting": generate_text(1, 300).upper(),
    "symbols": generate_text(2, 300).replace(" ", "### "),
    "keywords": " ".join(
        word for word in generate_text(3, 600).split() if len(word) > 5
    ),
    "numbers": " ".join(str(n * 7919) for n in range(300)),
    "short": generate_text(4, 49),
    "looping": f"{generate_text(5, 40)} " * 8,
}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (lang, generate_text(n, 300, lang)) for lang in STOPWORDS for n in range(40)
    ]
    rows += [("en", text) for text in LOW_QUALITY_TEXTS.values()] * 50 + [
        ("rare", LOW_QUALITY_TEXTS["symbols"]),
        (None, None),
    ]
    return quality.fit_language_profiles(
        create_local_dataframe(spark, rows, "lang string, text string").repartition(3)
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 5], [7, 0, 0], [0, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923, 1], abs=1e-6)


def test_job_matches_brute_force_counts_and_agrees_with_labels(spark, small_dir):
    result = queries.quality_verdicts(spark, small_dir)
    expected = {
        doc_id: brute_force.compute_quality_counts(text)
        for doc_id, text in read_texts(small_dir).items()
    }
    assert collect_as_dict(result, "doc_id", *COUNT_COLUMNS) == expected
    rows = result.toPandas().merge(
        pq.read_table(f"{small_dir}/labels.parquet").to_pandas(), on="doc_id"
    )
    assert not rows[rows.base_failed].kept.any()
    pass_rate = rows[~rows.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.15


def test_profiles_exclude_duplicates_low_quality_text_and_rare_languages(references):
    assert [profile.lang for profile in references] == ["de", "en"]
    for profile in references:
        assert set(STOPWORDS[profile.lang][:10]) <= set(profile.words)
        assert profile.word_shares[-1] == pytest.approx(0.7, abs=0.05)


def test_keeps_only_clean_text_across_lengths_and_known_languages(spark, references):
    clean_texts = {
        (lang, size): generate_text(size, size, lang)
        for lang in STOPWORDS
        for size in (50, 51, 80, 200, 3000)
    }
    docs = documents(
        spark, enumerate([*clean_texts.values(), *LOW_QUALITY_TEXTS.values()])
    )
    filtered_docs = quality.evaluate_quality(docs, references).where("kept")
    assert collect_as_dict(filtered_docs, "doc_id", "nearest_lang") == {
        n: lang for n, (lang, _) in enumerate(clean_texts)
    }


def test_handles_dirty_rows(spark, references):
    texts = dict(
        enumerate(
            [generate_text(1, 200_000), *EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]
        )
    )
    actual = collect_as_dict(
        quality.evaluate_quality(documents(spark, texts), references),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == {
        doc_id: brute_force.compute_quality_counts(text)
        for doc_id, text in texts.items()
    }
    docs = make_dirty_documents(spark, texts)
    filtered_docs = quality.drop_low_quality(docs, references)
    assert filtered_docs.columns == docs.columns
    assert sorted(str(row.doc_id) for row in filtered_docs.collect()) == [
        "0",
        "0",
        "None",
    ]


def test_only_base_rules_apply_without_profiles(spark):
    docs = documents(
        spark, {1: LOW_QUALITY_TEXTS["symbols"], 2: LOW_QUALITY_TEXTS["short"], 3: None}
    )
    result = quality.evaluate_quality(docs, quality.fit_language_profiles(docs))
    assert collect_as_dict(result, "doc_id", "kept", "word_distance") == {
        1: (True, None),
        2: (False, None),
        3: (False, None),
    }


def test_language_without_profile_is_not_filtered_by_other_profiles(spark, references):
    cyrillic = generate_text(1, 200).translate(str.maketrans("aeiou", "аеиоу"))
    rows = [
        (1, "xx", cyrillic),
        (2, "en", cyrillic),
        (3, None, generate_text(1, 200)),
        (4, None, LOW_QUALITY_TEXTS["symbols"]),
    ]
    result = quality.evaluate_quality(
        create_local_dataframe(spark, rows, "doc_id long, lang string, text string"),
        references,
    )
    assert collect_as_dict(result, "doc_id", "kept") == {
        1: True,
        2: False,
        3: True,
        4: False,
    }


def test_fits_profiles_for_most_frequent_languages(spark):
    docs = documents(spark, {n: generate_text(n, 60) for n in range(7)}).withColumn(
        "lang", F.col("doc_id") % 5
    )
    assert [
        profile.lang
        for profile in quality.fit_language_profiles(
            docs, min_documents=1, max_languages=2
        )
    ] == ["0", "1"]


def test_drops_low_quality_text_across_hundreds_of_languages(spark):
    # The language codes are synthetic. Only the last one uses German words.
    text_lang_by_code = {f"x{n:03}": "en" for n in range(299)} | {"x299": "de"}
    rows = [
        (lang, generate_text(n, 300, text_lang))
        for lang, text_lang in text_lang_by_code.items()
        for n in range(quality.MIN_DOCUMENTS)
    ]
    profiles = quality.fit_language_profiles(
        create_local_dataframe(spark, rows, "lang string, text string")
    )
    clean_rows = [
        (lang, generate_text(0, 300, text_lang))
        for lang, text_lang in [*text_lang_by_code.items(), (None, "de")]
    ]
    low_quality_rows = [
        (lang, LOW_QUALITY_TEXTS["symbols"]) for lang in text_lang_by_code
    ]
    docs = create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(clean_rows + low_quality_rows)],
        "doc_id long, lang string, text string",
    )
    nearest_langs = collect_as_dict(
        quality.evaluate_quality(docs, profiles).where("kept"), "doc_id", "nearest_lang"
    )
    assert nearest_langs == dict.fromkeys(range(299), "x000") | {
        299: "x299",
        300: "x299",
    }
    assert {
        row.doc_id for row in quality.drop_low_quality(docs, profiles).collect()
    } == set(nearest_langs)
    assert [profile.lang for profile in profiles] == list(text_lang_by_code)


def test_evaluation_runs_in_one_pass_without_shuffle(spark, tiny_dir, references):
    docs = queries.read_corpus_table(spark, tiny_dir, "documents")
    for result in (
        quality.evaluate_quality(docs, references),
        quality.drop_low_quality(docs, references),
    ):
        plan = get_final_plan(result)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
