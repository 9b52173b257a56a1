"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word only once.

Most tokenizers never produce a token that spans the space between two words. For those, a text's token
ids are the concatenation of its words' ids, so each worker process caches the words it has encoded.
"""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shutterwatch.llm.arrays import bounded_slices, lengths_to_offsets
from shutterwatch.llm.words import byte_membership_mask, string_array, text_bytes

# Word cache size limit. On overflow the newer half is evicted, since frequent words tend to be cached first.
MEMORY_BYTES = 32 << 20

# Small batches keep the tokenizer's per-word results in the CPU cache.
_BYTES_PER_CALL = 1 << 11
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_LETTERS = string.ascii_letters.encode()
_SAMPLE_TEXT = "One of the  words, isn't it? So.\n\nIn 2024 \n l'été (é è) cost $3.50 !\n  New York  12 34 \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


class TextEncoder:
    """A tokenizer that is loaded on the driver and broadcast for use in tasks.

    Appends ``end_id`` to every text, adds no other special tokens, and never truncates or pads. Falls back
    to encoding whole texts if word-by-word encoding gives different ids on a sample text.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        if end_id < 0:
            raise ValueError("end_id must not be negative")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Without special tokens the post-processor does not affect the ids, but it would still run for every word.
        tokenizer.post_processor = None
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        sample = pa.array([_SAMPLE_TEXT])
        self._by_word = (
            _encode(tokenizer, _split_texts(sample, True)[0]).flatten()
            == _encode(tokenizer, sample).flatten()
        )
        # Each worker process loads a broadcast value once, so its word cache is reused by later tasks.
        self._worker = spark.sparkContext.broadcast(
            {"tokenizer": tokenizer, "memory": None}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. Null texts are treated as empty."""
        words, word_offsets = _split_texts(texts, self._by_word)
        encoded = words.dictionary_encode()
        word_ids = self._look_up(encoded.dictionary).take(encoded.indices)
        offsets = word_ids.offsets.to_numpy()[word_offsets].astype(np.int64)
        ids = np.insert(word_ids.flatten().to_numpy(), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        worker_state = self._worker.value
        cached_words, cached_ids = worker_state["memory"] or (
            words[:0],
            _encode(worker_state["tokenizer"], words[:0]),
        )
        input_idx = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(cache_misses))
        cached_words = pa.concat_arrays([cached_words, cache_misses])
        cached_ids = pa.concat_arrays(
            [cached_ids, _encode(worker_state["tokenizer"], cache_misses)]
        )
        n_retained = (
            len(cached_words) // 2
            if cached_words.nbytes + cached_ids.nbytes > MEMORY_BYTES
            else len(cached_words)
        )
        worker_state["memory"] = cached_words[:n_retained], cached_ids[:n_retained]
        return cached_ids.take(cache_idx)


def ids_to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build a binary array with ``counts[i]`` consecutive ids in row ``i``, four little-endian bytes per id."""
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(counts)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _split_texts(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the pieces and the index of each text's first piece.

    Splits before a space or newline that follows a visible ASCII character, and before a space that precedes
    one. Other positions are unsafe, because adjacent Unicode whitespace could belong to the same token.
    A comma or period is also split from the preceding letter, so that it does not cause a cache miss.
    """
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        is_visible = byte_membership_mask(data, _VISIBLE_ASCII)
        is_boundary[1:-1] = is_visible[:-1] & byte_membership_mask(data[1:], b" \n")
        is_boundary[1:-1] |= byte_membership_mask(
            data[:-1], _LETTERS
        ) & byte_membership_mask(data[1:], b",.")
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return string_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    # Each Spark task has one core; by default the library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    parts = [pa.array([], pa.list_(pa.uint32()))]
    for rows in bounded_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
        strings = texts[rows].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        parts.append(pa.array([encoding.ids for encoding in encodings], parts[0].type))
    return pa.concat_arrays(parts)
