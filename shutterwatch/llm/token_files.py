"""Binary shard files of token ids, bit-packed to the minimum width required by the vocabulary.

A shard contains whole documents in ascending ``doc_id`` order. All numbers are little-endian::

    header    b"TOKBITS1", then bits per id and number of documents (uint64 each)
    doc_ids   int64 per document
    offsets   int64 token offset within the shard per document, followed by the total token count
    blocks    64 ids each, in exactly ``bits`` 64-bit words, lowest bits first; the last is zero-padded

Block ``b`` starts at byte ``8 * bits * b`` of the blocks section, so reading any range of ids takes one
seek and a few vectorized shifts. The ``manifest`` Parquet table next to the shards lists each one with
its offset in the global token stream. It is written last and lists only files from successful tasks,
so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.llm.arrays import bounded_slices, lengths_to_offsets
from shutterwatch.llm.bit_packing import (
    BLOCK_IDS,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from shutterwatch.llm.frames import select_id_and_text, deduplicate_by_doc_id, stored
from shutterwatch.llm.tokenizing import TextEncoder, ids_to_binary_array
from shutterwatch.llm.words import text_chunks
from shutterwatch.operators.ranking import with_running_totals
from shutterwatch.session import get_shuffle_partitions
from shutterwatch.sources import folders

IDS_PER_SHARD = 1 << 23

_MAGIC = b"TOKBITS1"
_HEADER_FORMAT = "<8sQQ"
_ID_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = IDS_PER_SHARD,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write shards of about ``shard_ids`` tokens to a new ``path``.

    Returns the manifest: ``file``, ``first_doc_id``, ``last_doc_id``, ``n_tokens`` and ``start``.
    Executors write through pyarrow, so ``path`` must be on a shared file system that it supports.
    A null text produces only ``end_id``. Rows with a null id are dropped, the rest are deduplicated
    by id, and other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    encoder = TextEncoder(spark, tokenizer_path, end_id)
    sorted_docs = (
        select_id_and_text(deduplicate_by_doc_id(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    write_partition = partial(
        _write_shards,
        folder=folders.qualify_path(spark, path),
        encoder=encoder,
        shard_ids=shard_ids,
    )
    shards = stored(
        sorted_docs.mapInArrow(
            write_partition,
            "file string, first_doc_id long, last_doc_id long, n_tokens long",
        )
    )
    with_offsets = with_running_totals(
        shards, [], ["first_doc_id"], {"end": F.col("n_tokens")}
    )
    with_offsets.select(
        *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    ).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token shards into one row per document: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary, four little-endian bytes per id.
    """
    shards = (
        spark.read.parquet(f"{path}/manifest")
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    read_partition = partial(_read_shards, folder=folders.qualify_path(spark, path))
    return shards.mapInArrow(read_partition, "doc_id long, start long, ids binary")


class TokenShard:
    """Random-access reader for an open shard file, usable from Spark tasks and training data loaders."""

    def __init__(self, file: pa.NativeFile):
        header_bytes = struct.calcsize(_HEADER_FORMAT)
        magic, self.bits, n_docs = struct.unpack(
            _HEADER_FORMAT, file.read_at(header_bytes, 0).ljust(header_bytes)
        )
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        index = np.frombuffer(file.read_at(8 * (2 * n_docs + 1), header_bytes), "<i8")
        self.doc_ids = index[:n_docs]
        self.offsets = index[n_docs:]
        self._file = file
        self._blocks_at = header_bytes + index.nbytes
        if len(self.offsets) != n_docs + 1 or file.size() != self._block_offset(
            -(-self.offsets[-1] // BLOCK_IDS)
        ):
            raise ValueError("The token shard is incomplete")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"The shard has no ids {start} to {stop}")
        start_byte = self._block_offset(start // BLOCK_IDS)
        end_byte = self._block_offset(-(-stop // BLOCK_IDS))
        return unpack_ids(
            self._file.read_at(end_byte - start_byte, start_byte), self.bits
        )[start % BLOCK_IDS :][: stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        row = np.searchsorted(self.doc_ids, doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.offsets[row], self.offsets[row + 1])

    def _block_offset(self, block: int) -> int:
        return self._blocks_at + 8 * self.bits * int(block)


class _ShardWriter:
    """In-memory shard builder. Full blocks are packed as ids arrive, and any remainder is buffered."""

    def __init__(self, bits: int):
        self.bits, self.n_ids = bits, 0
        self._doc_ids = []
        self._counts = []
        self._blocks = []
        self._waiting = np.empty(0, np.uint32)

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._counts.append(counts)
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_block_ids, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
        self._blocks.append(pack_ids(full_block_ids, self.bits))

    def save(self, folder: str) -> pa.RecordBatch:
        """Write the shard under a file name unique to this task attempt, and return its manifest row."""
        doc_ids = np.concatenate(self._doc_ids)
        offsets = lengths_to_offsets(np.concatenate(self._counts))
        name = f"{doc_ids[0]:020d}-{uuid.uuid4().hex}.tokens"
        file_system, root = FileSystem.from_uri(folder)
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{name}") as file:
            file.write(struct.pack(_HEADER_FORMAT, _MAGIC, self.bits, len(doc_ids)))
            file.write(np.concatenate([doc_ids, offsets]).astype("<i8").tobytes())
            file.writelines([*self._blocks, pack_ids(self._waiting, self.bits)])
        return pa.record_batch(
            {
                "file": [name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_tokens": [self.n_ids],
            }
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: TextEncoder, shard_ids: int
) -> Iterator[pa.RecordBatch]:
    writer = _ShardWriter(required_bit_width(encoder.largest_id))
    for chunk in text_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        counts = np.diff(offsets)
        for rows in bounded_slices(counts, shard_ids):
            writer.add(
                doc_ids[rows],
                counts[rows],
                ids[offsets[rows.start] : offsets[rows.stop]],
            )
            if writer.n_ids >= shard_ids:
                yield writer.save(folder)
                writer = _ShardWriter(writer.bits)
    if writer.n_ids:
        yield writer.save(folder)


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{entry['file']}") as file:
            shard = TokenShard(file)
            counts = np.diff(shard.offsets)
            for rows in bounded_slices(counts, _ID_BATCH_SIZE):
                ids = ids_to_binary_array(
                    shard.ids(shard.offsets[rows.start], shard.offsets[rows.stop]),
                    counts[rows],
                )
                starts = entry["start"] + shard.offsets[rows]
                yield pa.record_batch(
                    {"doc_id": shard.doc_ids[rows], "start": starts, "ids": ids}
                )
