"""Score documents with a log-bilinear language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each document.
The vocabulary holds exact counts for all training tokens and remains a DataFrame. The network uses a
bounded set of symbols (token classes): the most frequent tokens each get a dedicated symbol, while the
rest are grouped by suffix and split their symbol's probability in proportion to their counts. A suffix
is a strong indicator of a word's language, part of speech and position in a sentence. Probabilities sum
to one over the full vocabulary plus a single unknown token.

Texts are stored in blocks of a few megabytes, each with its own dictionary of distinct tokens. Only the
dictionaries are shuffled for the vocabulary join, so a frequent token contributes one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.llm.arrays import list_array, lengths_to_offsets
from shutterwatch.llm.bit_packing import required_bit_width, pack_ids, unpack_ids
from shutterwatch.llm.frames import select_id_and_text, deduplicate_by_doc_id, stored
from shutterwatch.llm.log_bilinear import LogBilinear, Trainer
from shutterwatch.llm.words import Words, text_chunks
from shutterwatch.session import default_settings, create_local_dataframe

UNIGRAM_SMOOTHING = 0.1

# Words are never empty, so the empty string is safe to use as the end-of-document token.
_END_TOKEN = ""
# Unknown tokens and tokens seen only once share the first symbol; each group gets half its probability.
_RARE_SYMBOL = 0
_OTHER_SUFFIX_SYMBOL = 1
# Let AQE use a shuffled hash join, avoiding a sort, when every vocabulary partition is within this size.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}
_TEXTS_SCHEMA = "block long, doc_ids array<long>, training array<boolean>, lengths array<long>, bits long, codes binary"
_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


class LanguageModelConfig(NamedTuple):
    """Network size and the number of parameter-averaging rounds that make up the single training epoch."""

    own_symbols: int = 128
    ending_symbols: int = 384
    context_size: int = 2
    dimensions: int = 16
    rounds: int = 3
    seed: int = 0


class LanguageModel(NamedTuple):
    """A trained model: vocabulary (``token``, ``count``, ``symbol``), vocabulary size, symbol counts and network."""

    vocabulary: DataFrame
    n_distinct: int
    symbol_counts: np.ndarray
    network: LogBilinear


def fit_and_score(
    docs: DataFrame,
    training_filter: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on every token of the documents matching ``training_filter``, then score all documents.

    The output columns match :func:`score_documents`, with ``held_out`` false for training documents.
    Each task trains on its own blocks and the parameters are averaged, so ``score`` varies slightly with
    partitioning; all other columns are exact. If there are no training documents, all scores are 0.
    """
    blocks = _blocks(docs, training_filter)
    vocabulary = _build_vocabulary(blocks, settings)
    totals = (
        vocabulary.groupBy("symbol")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct"))
        .collect()
    )
    symbol_counts = np.zeros(
        1 + max((row.symbol for row in totals), default=_RARE_SYMBOL), np.int64
    )
    symbol_counts[[row.symbol for row in totals]] = [row.tokens for row in totals]
    encoded_blocks = _encode_blocks(blocks, vocabulary)
    network = _train(encoded_blocks, symbol_counts, settings)
    model = LanguageModel(
        vocabulary, sum(row.distinct for row in totals), symbol_counts, network
    )
    return model, _scores(encoded_blocks, model)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with a trained model.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of a unigram
    baseline with additive smoothing. Null or empty text consists of just the end token. Rows with a
    null ID are dropped, the rest are deduplicated by ID, and other columns are ignored.
    """
    return _scores(_encode_blocks(_blocks(docs, F.lit(False)), model.vocabulary), model)


def _blocks(docs: DataFrame, training_filter: Column) -> DataFrame:
    """Tokenize documents into one row per chunk, with its distinct ``tokens`` and their training ``counts``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words(chunk["text"], lower_case=True)
            codes, dictionary = words.encode()
            codes = np.insert(codes, words.offsets[1:], len(dictionary))
            lengths = words.counts + 1
            is_training = np.repeat(
                chunk["training"].to_numpy(zero_copy_only=False), lengths
            )
            bit_width = required_bit_width(len(dictionary))
            yield pa.record_batch(
                {
                    "block": chunk["doc_id"][:1],
                    "doc_ids": _single_row_list_array(chunk["doc_id"]),
                    "training": _single_row_list_array(chunk["training"]),
                    "lengths": _single_row_list_array(lengths),
                    "bits": [bit_width],
                    "codes": [pack_ids(codes, bit_width)],
                    "tokens": _single_row_list_array(
                        pa.concat_arrays(
                            [dictionary.cast(pa.string()), pa.array([_END_TOKEN])]
                        )
                    ),
                    "counts": _single_row_list_array(
                        np.bincount(codes[is_training], minlength=len(dictionary) + 1)
                    ),
                }
            )

    flagged_docs = select_id_and_text(
        deduplicate_by_doc_id(docs),
        F.coalesce(training_filter, F.lit(False)).alias("training"),
    )
    return stored(
        flagged_docs.mapInArrow(
            tokenize, f"{_TEXTS_SCHEMA}, tokens array<string>, counts array<long>"
        )
    )


def _single_row_list_array(items: pa.Array | np.ndarray) -> pa.ListArray:
    return list_array(np.array([len(items)]), items)


def _build_vocabulary(blocks: DataFrame, settings: LanguageModelConfig) -> DataFrame:
    """Count the training tokens and assign each a symbol.

    The two fallback symbols come first, then the most frequent tokens, then the most frequent suffixes of the rest.
    A token's suffix is its last two characters, or three if it ends in punctuation.
    """
    per_block_counts = blocks.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
        "token", "count"
    )
    counts = stored(
        per_block_counts.filter(F.col("count") > 0)
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    is_repeated = F.col("count") > 1
    first_token_symbol = _OTHER_SUFFIX_SYMBOL + 1
    token_symbols = _top_k_symbols(
        counts.filter(is_repeated), "token", settings.own_symbols, first_token_symbol
    )
    suffix = F.right(
        "token", 2 + F.right("token", F.lit(1)).rlike(r"\p{P}").cast("int")
    )
    tokens = counts.join(token_symbols, "token", "left").withColumn(
        "ending", F.when(is_repeated, suffix)
    )
    suffix_counts = (
        tokens.filter(is_repeated & F.isnull("of_token"))
        .groupBy("ending")
        .agg(F.sum("count").alias("count"))
    )
    suffix_symbols = _top_k_symbols(
        suffix_counts,
        "ending",
        settings.ending_symbols,
        first_token_symbol + settings.own_symbols,
    )
    symbol = F.when(
        is_repeated, F.coalesce("of_token", "of_ending", F.lit(_OTHER_SUFFIX_SYMBOL))
    ).otherwise(_RARE_SYMBOL)
    return tokens.join(suffix_symbols, "ending", "left").select(
        "token", "count", symbol.alias("symbol")
    )


def _top_k_symbols(counts: DataFrame, key: str, k: int, first_symbol: int) -> DataFrame:
    """Return a broadcast lookup of the ``k`` most frequent ``key`` values, with their symbols in ``of_<key>``."""
    top_rows = counts.orderBy(F.desc("count"), key).limit(k).collect()
    symbol_rows = [
        (row[key], symbol) for symbol, row in enumerate(top_rows, first_symbol)
    ]
    return F.broadcast(
        create_local_dataframe(
            counts.sparkSession, symbol_rows, f"{key} string, of_{key} int"
        )
    )


def _encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each block's distinct tokens with their ``counts`` and ``symbols`` from the vocabulary."""

    def add_vocabulary_columns(block: pa.Table, known_tokens: pa.Table) -> pa.Table:
        for name in ("count", "symbol"):
            values = np.zeros(1 << block["bits"][0].as_py(), np.int64)
            values[known_tokens["code"].to_numpy()] = known_tokens[name].to_numpy()
            block = block.append_column(f"{name}s", pa.array([values.tobytes()]))
        return block

    tokens = blocks.select("block", F.posexplode("tokens").alias("code", "token"))
    with default_settings(blocks.sparkSession, _SHUFFLED_HASH_JOIN_CONF):
        known_tokens = stored(tokens.join(vocabulary, "token").drop("token"))
    cogrouped = (
        blocks.drop("tokens", "counts")
        .groupBy("block")
        .cogroup(known_tokens.groupBy("block"))
    )
    return stored(
        cogrouped.applyInArrow(
            add_vocabulary_columns, f"{_TEXTS_SCHEMA}, counts binary, symbols binary"
        )
    )


class _EncodedBlock:
    """An encoded block of documents, with a symbol for every token."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids, self.training, self.lengths = (
            row[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("doc_ids", "training", "lengths")
        )
        self._row = row
        self._codes = unpack_ids(row["codes"][0].as_buffer(), row["bits"][0].as_py())[
            : self.lengths.sum()
        ]
        self.symbols = self._per_token("symbols")

    @cached_property
    def counts(self) -> np.ndarray:
        """Each token's frequency in the training data."""
        return self._per_token("counts")

    def contexts(
        self, network: LogBilinear, positions: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the symbols preceding each position, nearest first, without crossing document boundaries."""
        shifted, columns = self.symbols, []
        for _ in range(network.context_size):
            shifted = np.roll(shifted, 1)
            shifted[lengths_to_offsets(self.lengths)[:-1]] = len(network.biases)
            columns.append(shifted[positions])
        return np.column_stack(columns)

    def _per_token(self, name: str) -> np.ndarray:
        return np.frombuffer(self._row[name][0].as_buffer(), np.int64).take(self._codes)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBlock]:
    return (
        _EncodedBlock(batch[i : i + 1]) for batch in batches for i in range(len(batch))
    )


def _train(
    encoded_blocks: DataFrame, symbol_counts: np.ndarray, settings: LanguageModelConfig
) -> LogBilinear:
    unigram_probs = (symbol_counts + 0.5) / (symbol_counts + 0.5).sum()
    network = LogBilinear.initial(
        unigram_probs, settings.context_size, settings.dimensions, settings.seed
    )
    for round_index in range(settings.rounds):
        train_partition = partial(
            _train_partition,
            network=network,
            shares=unigram_probs,
            turn=round_index,
            settings=settings,
        )
        partition_params = encoded_blocks.mapInArrow(
            train_partition, "weight long, values array<float>"
        ).select("weight", F.posexplode("values"))
        weighted_means = partition_params.groupBy("pos").agg(
            (F.sum(F.col("col") * F.col("weight")) / F.sum("weight")).alias("mean")
        )
        params = weighted_means.toArrow().sort_by("pos")["mean"].to_numpy()
        network = network.with_values(params) if len(params) else network
    return network


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    network: LogBilinear,
    shares: np.ndarray,
    turn: int,
    settings: LanguageModelConfig,
) -> Iterator[pa.RecordBatch]:
    """Train on this round's slice of the partition's training tokens and yield the updated parameters.

    The RNG is seeded deterministically, so a retried task draws the same samples.
    """
    trainer = Trainer(network, shares)
    for block in _iter_blocks(batches):
        positions = np.flatnonzero(np.repeat(block.training, block.lengths))[
            turn :: settings.rounds
        ]
        rng = np.random.default_rng([settings.seed, turn, abs(int(block.doc_ids[0]))])
        trainer.learn(block.contexts(network, positions), block.symbols[positions], rng)
    if trainer.n_examples:
        yield pa.record_batch(
            {
                "weight": [trainer.n_examples],
                "values": _single_row_list_array(trainer.model.flat()),
            }
        )


def _scores(encoded_blocks: DataFrame, model: LanguageModel) -> DataFrame:
    _, n_distinct, symbol_counts, network = model
    n_train_tokens = int(symbol_counts.sum())
    smoothed_total = n_train_tokens + UNIGRAM_SMOOTHING * (n_distinct + 1)
    unknown_count = max(1, symbol_counts[_RARE_SYMBOL])
    symbol_totals = symbol_counts + unknown_count * (
        np.arange(len(symbol_counts)) == _RARE_SYMBOL
    )
    # Mask symbols that have no tokens so they receive zero probability.
    network = network._replace(
        biases=np.where(symbol_totals > 0, network.biases, -np.inf)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            sum_per_document = partial(
                np.add.reduceat, indices=lengths_to_offsets(block.lengths)[:-1]
            )
            symbol_log_probs = network.log_probabilities(
                block.contexts(network), block.symbols
            )
            emission_probs = (
                np.where(block.counts > 0, block.counts, unknown_count)
                / symbol_totals[block.symbols]
            )
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "held_out": ~block.training,
                    "n_tokens": block.lengths,
                    "n_known": sum_per_document(np.sign(block.counts)),
                    "train_tokens": np.full(len(block.doc_ids), n_train_tokens),
                    "base_score": sum_per_document(
                        np.log10((block.counts + UNIGRAM_SMOOTHING) / smoothed_total)
                    ),
                    "score": sum_per_document(
                        symbol_log_probs / np.log(10) + np.log10(emission_probs)
                    ),
                }
            )

    return encoded_blocks.mapInArrow(score_partition, _SCORE_SCHEMA)
