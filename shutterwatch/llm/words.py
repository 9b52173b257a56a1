"""Word tokenization of Arrow text columns in bounded chunks, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shutterwatch.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
)

# Bytes of text a task processes at once. A longer text is never split; it gets its own chunk.
CHUNK_BYTES = 4 << 20

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide a column into size-bounded chunks without splitting any text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of :func:`text_bytes`."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def map_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Translate every byte using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    return map_bytes(data, bytes(code in members for code in range(256))).view(bool)


class Words:
    """The words in a chunk of texts, indexed consecutively across all texts.

    ``data`` holds the concatenated bytes, ``text_offsets`` the byte offset of each text, and ``starts`` and
    ``ends`` the byte range of each word. Text ``i`` has ``counts[i]`` words, starting at word index ``offsets[i]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower_case: bool = False
    ):
        self.data, self.text_offsets = text_bytes(
            pc.ascii_lower(texts) if lower_case else texts
        )
        self._in_word = ~byte_membership_mask(self.data, separators)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the chunk's vocabulary."""
        encoded = string_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        codes, vocabulary = self.encode()
        vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary)
        )[codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_row_indices(counts), concat_ranges(self.offsets[:-1], counts)

    def covered(
        self, span_starts: np.ndarray, span_lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given word spans."""
        size = len(self.starts) + 1
        deltas = np.bincount(span_starts, minlength=size) - np.bincount(
            span_starts + span_lengths, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.offsets])
