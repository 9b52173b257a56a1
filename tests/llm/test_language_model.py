"""Tests for language model counts, gradients, probability normalisation and held-out performance."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shutterwatch.llm import language_model, queries
from shutterwatch.llm.frames import in_first_fold
from shutterwatch.llm.log_bilinear import LogBilinear
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import collect_as_dict

EXACT_COLUMNS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score")
SHARES = np.array([0.4, 0.3, 0.2, 0.1])


def assert_exact_columns(result, texts):
    expected = brute_force.compute_unigram_scores(texts)
    assert collect_as_dict(result, "doc_id", *EXACT_COLUMNS) == {
        doc_id: (*counts, pytest.approx(score, rel=1e-10))
        for doc_id, (*counts, score) in expected.items()
    }


def test_job_counts_exactly_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    result = queries.language_model_scores(spark, small_dir)
    assert_exact_columns(result, read_texts(small_dir))
    rows = result.toPandas()
    assert np.isfinite(rows.score).all() and (rows.score < 0).all()
    assert rows[rows.held_out].score.sum() > rows[rows.held_out].base_score.sum()


@pytest.mark.parametrize("dimensions", [3, 4])
def test_gradient_matches_finite_differences(dimensions):
    model = LogBilinear(
        *(
            5 * param.astype(float)
            for param in LogBilinear.initial(SHARES, 2, dimensions, seed=1)
        )
    )
    contexts = np.array([[0, 4], [1, 1], [0, 2]])
    symbols = np.array([1, 1, 3])
    noise = np.array([0, 1, 0])

    def compute_loss():
        scores = (
            model.contexts[contexts].reshape(3, -1) @ model.mapping @ model.targets.T
            + model.biases
        )
        log_odds = scores - np.log(len(noise) * SHARES)
        return (
            np.logaddexp(0, -log_odds[range(3), symbols]).sum()
            + np.logaddexp(0, log_odds[:, noise]).sum()
        )

    for param, gradient in zip(
        model, model.noise_contrast_gradient(contexts, symbols, noise, SHARES)
    ):
        for index in np.ndindex(param.shape):
            loss_before = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_probabilities_sum_to_one_for_every_context():
    model = LogBilinear.initial(SHARES, 5, 4, seed=2)
    cases = np.array(list(itertools.product(*[range(5)] * 5, range(4))))
    probabilities = np.exp(
        model.with_values(10 * model.flat()).log_probabilities(
            cases[:, :5], cases[:, 5]
        )
    )
    assert probabilities.reshape(-1, 4).sum(axis=1) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("context_size", [1, 2, 3])
def test_factored_normaliser_matches_per_token_softmax(context_size):
    model = LogBilinear.initial(np.full(50, 0.02), context_size, 4, seed=3)
    model = model.with_values(10 * model.flat())
    rng = np.random.default_rng(4)
    contexts = rng.integers(0, 51, (5000, context_size))
    symbols = rng.integers(0, 50, 5000)
    scores = (
        model.contexts[contexts].reshape(5000, -1) @ model.mapping @ model.targets.T
        + model.biases
    )
    expected = scores[range(5000), symbols] - np.logaddexp.reduce(
        scores.astype(float), axis=1
    )
    assert model.log_probabilities(contexts, symbols) == pytest.approx(
        expected, abs=1e-4
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    texts = dict(enumerate(["", "", "a"] * 40 + ["b"] * 20 + ["c"] * 17 + ["d", "e"]))
    # With no training rounds the network ignores context, so text probabilities form a geometric series.
    config = language_model.LanguageModelConfig(own_symbols=2, dimensions=1, rounds=0)
    model, _ = language_model.fit_and_score(
        documents(spark, texts), F.lit(True), config
    )
    eval_docs = documents(spark, enumerate(["", *"abcde", "unknown"]))
    scores = collect_as_dict(
        language_model.score_documents(eval_docs, model), "doc_id", "score"
    )
    eos_prob = 10 ** scores.pop(0)
    assert eos_prob + sum(
        10**score / eos_prob for score in scores.values()
    ) == pytest.approx(1, abs=2e-3)


def test_learns_word_order_across_partitions(spark):
    rng = random.Random(1)

    def generate_sequential_words():
        start = rng.randrange(30)
        return [f"w{(start + step) % 30}" for step in range(100)]

    corpus = documents(
        spark, {n: " ".join(generate_sequential_words()) for n in range(3000)}
    )
    model, _ = language_model.fit_and_score(corpus, F.lit(True))
    words = generate_sequential_words()
    eval_docs = documents(
        spark, {1: " ".join(words), 2: " ".join(rng.sample(words, len(words)))}
    )
    scores = collect_as_dict(
        language_model.score_documents(eval_docs, model),
        "doc_id",
        "score",
        "base_score",
    )
    assert scores[1][0] > 0.2 * scores[1][1]
    assert scores[2][0] < scores[2][1]


def test_learns_suffix_agreement_for_words_without_dedicated_symbols(spark):
    rng = random.Random(2)

    def generate_suffixed_text(suffixes):
        return " ".join(f"w{rng.randrange(2000)}{suffix}" for suffix in suffixes)

    corpus = documents(
        spark,
        {
            n: generate_suffixed_text([("os", "en", "ée")[n % 3]] * 99)
            for n in range(3000)
        },
    )
    model, _ = language_model.fit_and_score(
        corpus, F.lit(True), language_model.LanguageModelConfig(own_symbols=1)
    )
    eval_docs = documents(
        spark,
        {
            1: generate_suffixed_text(["ée"] * 99),
            2: generate_suffixed_text(["os", "en", "ée"] * 33),
        },
    )
    scores = collect_as_dict(
        language_model.score_documents(eval_docs, model),
        "doc_id",
        "score",
        "base_score",
    )
    assert scores[1][0] - scores[1][1] > 0.8 * 99 * np.log10(3)
    assert scores[2][0] < scores[2][1]


def test_score_is_independent_of_preceding_documents(spark):
    corpus = documents(spark, {n: generate_text(n, 50) for n in range(20)})
    model, _ = language_model.fit_and_score(
        corpus,
        F.lit(True),
        language_model.LanguageModelConfig(context_size=3, rounds=1),
    )
    texts = [
        "the of and",
        "",
        "the of and",
        "in",
        "the of and",
        generate_text(1, 50),
        "the of and",
    ]
    eval_docs = documents(spark, enumerate(texts), partitions=1)
    scores = collect_as_dict(
        language_model.score_documents(eval_docs, model), "doc_id", "score"
    )
    assert [scores[2], scores[4], scores[6]] == pytest.approx([scores[0]] * 3, rel=1e-7)


def test_tokens_share_symbols_by_suffix(spark):
    text = (
        "the " * 9
        + "going doing " * 4
        + "going. doing. " * 3
        + "asked fixes " * 2
        + "singing"
    )
    config = language_model.LanguageModelConfig(
        own_symbols=1, ending_symbols=2, rounds=0
    )
    model, _ = language_model.fit_and_score(
        documents(spark, {1: text}), F.lit(True), config
    )
    tokens_by_symbol = [
        ["singing", ""],
        ["asked", "fixes"],
        ["the"],
        ["going", "doing"],
        ["going.", "doing."],
    ]
    expected = {
        token: symbol
        for symbol, tokens in enumerate(tokens_by_symbol)
        for token in tokens
    }
    assert collect_as_dict(model.vocabulary, "token", "symbol") == expected


def test_handles_dirty_rows_across_many_chunks(spark, monkeypatch):
    monkeypatch.setattr("shutterwatch.llm.words.CHUNK_BYTES", 300)
    texts = dict(
        enumerate(
            [
                generate_text(1, 200_000),
                *EDGE_CASE_TEXTS * 4,
                *(generate_text(n, 30) for n in range(40)),
            ],
            start=-9,
        )
    )
    _, result = language_model.fit_and_score(
        make_dirty_documents(spark, texts), ~in_first_fold(10)
    )
    assert_exact_columns(result, texts)
    assert np.isfinite(result.toPandas().score).all()


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    _, result = language_model.fit_and_score(
        documents(spark, {1: "a b", 2: None}), F.lit(None).cast("boolean")
    )
    assert collect_as_dict(result, "doc_id", *EXACT_COLUMNS, "score") == {
        1: (True, 3, 0, 0, 0, 0),
        2: (True, 1, 0, 0, 0, 0),
    }
