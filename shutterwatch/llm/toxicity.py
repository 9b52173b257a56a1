"""Lexicon-based toxicity scoring using Aho-Corasick matching on normalized text.

A text's score is the logistic function of the lexicon's bias plus its matched weight per hundred
words. Matches inside an exception phrase are ignored. A small English lexicon is built in;
:func:`fit_lexicon` learns additional terms from labelled documents in any language and fits the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterwatch.llm.arrays import logistic, lengths_to_offsets
from shutterwatch.llm.folding import fold
from shutterwatch.llm.frames import select_id_and_text, stored
from shutterwatch.llm.words import text_chunks

MAX_FIT_ROWS = 20_000
MAX_TERMS = 2_000

# Common English insults and obscenities; a trailing * matches any word with that prefix.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "cunt*",
    "dickhead*",
    "dimwit*",
    "douchebag*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "loser",
    "losers",
    "moron*",
    "motherfuck*",
    "piece of shit",
    "scum",
    "scumbag*",
    "shithead*",
    "shut up",
    "slut",
    "sluts",
    "stupid",
    "wanker*",
    "whore*",
)

# Harmless phrases that contain a word which is otherwise an insult.
EXCEPTIONS = (
    "bastard sword",
    "clown fish",
    "garbage collection",
    "garbage collector",
    "idiot light",
    "idiot proof",
    "jerk chicken",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Added to every word count so that a single match does not saturate the score of a very short text.
_LENGTH_PRIOR = 20
_STEM_LETTERS = (4, 8)
# Thresholds for learned terms: minimum document frequency in toxic texts and minimum lift over clean texts.
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 5
_L1 = 0.05
_L2 = 0.05
_FIT_STEPS = 600
_STEP_SIZE = 0.1


class Lexicon(NamedTuple):
    """Weighted terms (words, stems and phrases), the bias (log-odds with no matches) and exception phrases."""

    weights: Mapping[str, float]
    bias: float
    exceptions: Sequence[str] = EXCEPTIONS


ENGLISH = Lexicon(dict.fromkeys(INSULTS, 4.0), bias=-4.0)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words`` and ``n_matches`` for each row, without a shuffle.

    The score depends only on the text. A null or empty text gets the same score as a text with no matches.
    Every row is scored, including those with null or duplicate ids. Other columns are ignored.
    """
    schema = "doc_id long, score double, n_words long, n_matches long"
    return select_id_and_text(docs).mapInArrow(
        partial(_score_batches, lexicon=lexicon), schema
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH,
    max_fit_rows: int = MAX_FIT_ROWS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``base_lexicon`` with up to ``max_terms`` words and stems that predict toxicity, and fit all weights.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other label values are ignored, and a document with both labels
    counts as toxic. Training samples at most ``max_fit_rows`` labels by id hash, half from each class, and
    deduplicates the texts. Weights are fitted by logistic regression with a non-negativity constraint.
    If either class has no texts, ``base_lexicon`` is returned unchanged.
    """
    examples = _sample_training_examples(docs, labels, max_fit_rows)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_lexicon
    base_patterns = set(_patterns(list(base_lexicon.weights)))
    candidates = _select_discriminative_terms(
        examples, class_counts[1], class_counts[0], max_terms
    )
    terms = [
        *base_lexicon.weights,
        *(
            term
            for term, pattern in zip(candidates, _patterns(candidates))
            if pattern not in base_patterns
        ),
    ]
    compute_rates = partial(
        _compute_term_rates, terms=terms, exceptions=base_lexicon.exceptions
    )
    rates = examples.mapInArrow(
        compute_rates, "example long, toxic int, term long, rate double"
    ).toArrow()
    prior = np.array([base_lexicon.weights.get(term, 0.0) for term in terms])
    sorted_rates = rates.sort_by([("example", "ascending"), ("term", "ascending")])
    weights, bias = _fit_weights(sorted_rates, class_counts, prior, base_lexicon.bias)
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
        base_lexicon.exceptions,
    )


class _Matcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        patterns = _patterns([*terms, *exceptions])
        self._n_terms = len(terms)
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, pattern in enumerate(patterns):
            if pattern.strip():
                self._automaton.add_word(pattern, index)
        self._automaton.make_automaton()

    def find(self, normalized_texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term index of every match not contained in an exception phrase."""
        matches = (
            self._automaton.iter("\n".join(normalized_texts))
            if len(self._automaton)
            else ()
        )
        match_ends, pattern_indices = np.fromiter(matches, np.dtype((np.int64, 2))).T
        is_term = pattern_indices < self._n_terms
        order = np.lexsort((is_term, match_ends - self._lengths[pattern_indices]))
        max_exception_end = np.maximum.accumulate(
            np.where(is_term, -1, match_ends)[order]
        )
        valid_matches = order[match_ends[order] > max_exception_end]
        text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in normalized_texts])
        )
        return (
            np.searchsorted(text_offsets, match_ends[valid_matches], "right") - 1,
            pattern_indices[valid_matches],
        )


def _patterns(terms: Sequence[str]) -> list[str]:
    return [
        normalized.rstrip() if term.endswith("*") else normalized
        for term, normalized in zip(terms, fold(terms))
    ]


def _count_words(normalized_texts: Sequence[str]) -> np.ndarray:
    return np.array([text.count(" ") - 1 for text in normalized_texts], np.int64)


def _per_hundred_words(totals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return 100 * totals / (n_words + _LENGTH_PRIOR)


def _score_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = _Matcher(list(lexicon.weights), lexicon.exceptions)
    weights = np.array(list(lexicon.weights.values()))
    for chunk in text_chunks(batches):
        normalized_texts = fold(chunk["text"].to_pylist())
        (text_indices, term_indices), n_words = matcher.find(
            normalized_texts
        ), _count_words(normalized_texts)
        density = _per_hundred_words(
            np.bincount(text_indices, weights[term_indices], len(chunk)), n_words
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "score": logistic(lexicon.bias + density),
                "n_words": n_words,
                "n_matches": np.bincount(text_indices, minlength=len(chunk)),
            }
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int
) -> DataFrame:
    """Return a stratified sample of normalized, deduplicated texts as ``example``, ``text`` and ``toxic``."""

    def normalize_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                {"text": fold(chunk["text"].to_pylist()), "toxic": chunk["toxic"]}
            )

    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean_labels, toxic_labels = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_fit_rows // 2)
        for label in (0, 1)
    )
    sampled_docs = select_id_and_text(docs).join(
        F.broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    texts = (
        sampled_docs.mapInArrow(normalize_texts, "text string, toxic int")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return stored(texts.withColumn("example", F.xxhash64("text")))


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Return the words and stems most overrepresented in toxic texts relative to clean texts."""
    words = F.array_distinct(F.split(F.trim("text"), " "))
    min_len, max_len = _STEM_LETTERS
    stems = [
        F.regexp_extract_all("text", F.lit(f" ([^ ]{{{length}}})"))
        for length in range(min_len, max_len + 1)
    ]
    wildcard_stems = F.transform(
        F.array_distinct(F.concat(*stems)), lambda stem: F.concat(stem, F.lit("*"))
    )
    counts = (
        examples.select(
            "toxic", F.explode(F.concat(words, wildcard_stems)).alias("term")
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.count_if(F.col("toxic") == 0).alias("in_clean"),
        )
    )
    lift = (F.col("in_toxic") / n_toxic) / ((F.col("in_clean") + 0.5) / n_clean)
    candidates = counts.filter(
        (F.col("term") != "")
        & (F.col("in_toxic") >= _MIN_TOXIC_TEXTS)
        & (lift >= _MIN_LIFT)
    )
    top_terms = candidates.orderBy(
        F.desc(F.col("in_toxic") * F.log(lift)), "term"
    ).limit(max_terms)
    return [row.term for row in top_terms.collect()]


def _compute_term_rates(
    batches: Iterator[pa.RecordBatch], terms: Sequence[str], exceptions: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    matcher = _Matcher(terms, exceptions)
    for chunk in text_chunks(batches):
        normalized_texts = chunk["text"].to_pylist()
        (text_indices, term_indices), counts = np.unique(
            np.stack(matcher.find(normalized_texts)), axis=1, return_counts=True
        )
        yield pa.record_batch(
            {
                "example": chunk["example"].take(text_indices),
                "toxic": chunk["toxic"].take(text_indices),
                "term": term_indices,
                "rate": _per_hundred_words(
                    counts, _count_words(normalized_texts)[text_indices]
                ),
            }
        )


def _fit_weights(
    rates: pa.Table, class_counts: Mapping[int, int], prior: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Minimize log loss with projected Adam, using an L1 penalty and an L2 penalty centred on ``prior``."""
    _, first_indices, example_indices = np.unique(
        rates["example"].to_numpy(), return_index=True, return_inverse=True
    )
    term_indices, term_rates, labels = (
        rates["term"].to_numpy(),
        rates["rate"].to_numpy(),
        rates["toxic"].to_numpy()[first_indices],
    )
    # Texts with no matches have identical features, so collapse them into one weighted row per class.
    sample_weights = np.append(
        np.ones(len(labels)),
        [class_counts[label] - np.sum(labels == label) for label in (0, 1)],
    )
    labels = np.append(labels, [0, 1])

    params = np.append(prior, bias)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _FIT_STEPS + 1):
        log_odds = params[-1] + np.bincount(
            example_indices, term_rates * params[term_indices], len(labels)
        )
        errors = sample_weights * (logistic(log_odds) - labels)
        weight_gradient = (
            np.bincount(term_indices, term_rates * errors[example_indices], len(prior))
            + _L1
            + _L2 * (params[:-1] - prior)
        )
        gradient = np.append(weight_gradient, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            _STEP_SIZE
            * (1 - step / _FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
