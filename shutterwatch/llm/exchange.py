"""Shuffle fingerprints so that equal keys are colocated. A corpus has roughly one fingerprint per word.

Row overhead would multiply the shuffle size, so entries are shuffled as packed arrays: one packet per
text chunk and key bucket. The bucket count scales with the entry count so that each bucket fits in a
single task. When a high bucket count would make packets too small, entries are routed through multiple
shuffle stages, each narrowing the bucket range as in a radix sort.

To prevent skew from hot keys, entries that already have a local match are marked as settled before
each shuffle, and only representative entries for their key are forwarded to its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shutterwatch.llm.arrays import KeyGroups, combine_hashes, mix64, run_start_mask
from shutterwatch.llm.words import text_chunks
from shutterwatch.session import get_shuffle_partitions

BUCKET_ENTRIES = 1 << 20
MAX_FAN_OUT = 1 << 14

_PACKET_SCHEMA = "address long, settled boolean, packet binary"

Entries = dict[str, np.ndarray]
Fields = dict[str, type]


class MatchSpec(NamedTuple):
    """Rules for matching entries that share a ``key``.

    ``fields`` maps field names to integer dtypes; wider values are truncated. ``thin`` takes a subset of a key's
    entries and returns two masks: settled entries (confirmed matches) and entries that must be forwarded.
    ``match`` takes all forwarded entries and returns a mask of the matches.
    """

    fields: Fields
    thin: Callable[[Entries, KeyGroups], tuple[np.ndarray, np.ndarray]]
    match: Callable[[Entries, KeyGroups], np.ndarray]


def find_matching_entries(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    spec: MatchSpec,
    n_entries: int,
) -> DataFrame:
    """Return one row per matching entry, with its ``bucket``. Entries both settled and forwarded may appear twice.

    ``extract_entries`` returns the entries for a chunk of ``docs``: their fields plus a 64-bit ``route``, whose upper
    half selects the bucket and is part of the entry's identity. ``n_entries`` is the estimated total entry count.
    """
    min_buckets = max(
        get_shuffle_partitions(docs.sparkSession), n_entries / BUCKET_ENTRIES, 2
    )
    n_shuffles = math.ceil(math.log(min_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(min_buckets ** (1 / n_shuffles))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            extracted = extract_entries(chunk)
            entries = {
                name: extracted[name].astype(dtype)
                for name, dtype in spec.fields.items()
            }
            entries["bucket"] = (extracted["route"] >> np.uint64(33)).astype(
                np.int32
            ) % fan_out**n_shuffles
            yield _build_packets(
                entries,
                spec,
                fan_out ** (n_shuffles - 1),
                sender=chunk["doc_id"][0].as_py(),
            )

    def match_bucket(packets: pa.Table) -> pa.Table:
        settled_packets, forwarded_packets = _split_by_state(packets)
        settled = _unpack_entries(settled_packets, _fields_with_bucket(spec))
        forwarded = _unpack_entries(forwarded_packets, spec.fields)
        forwarded["bucket"] = np.full(
            len(forwarded["key"]), packets["address"][0].as_py()
        ).astype(np.int32)
        is_match = spec.match(forwarded, KeyGroups(forwarded["key"]))
        return pa.table(
            {
                name: np.concatenate([settled[name], forwarded[name][is_match]])
                for name in settled
            }
        )

    # Sort for deterministic chunking: a retried task's packets must be consistent with those already delivered.
    packets = docs.sortWithinPartitions("doc_id").mapInArrow(
        pack_partition, _PACKET_SCHEMA
    )
    for remaining_shuffles in reversed(range(n_shuffles - 1)):
        packets = _relay_packets(packets, spec, fan_out**remaining_shuffles)
    schema = pa.schema(
        {
            name: pa.from_numpy_dtype(dtype)
            for name, dtype in _fields_with_bucket(spec).items()
        }
    )
    return packets.groupBy("address").applyInArrow(
        match_bucket, from_arrow_schema(schema)
    )


def _relay_packets(packets_df: DataFrame, spec: MatchSpec, span: int) -> DataFrame:
    def relay(packets: pa.Table) -> pa.Table:
        settled, forwarded = _split_by_state(packets)
        entries = _unpack_entries(forwarded, _fields_with_bucket(spec))
        next_packets = _build_packets(
            entries, spec, span, sender=packets["address"][0].as_py()
        )
        return pa.concat_tables([settled, pa.table(next_packets).cast(settled.schema)])

    return packets_df.groupBy("address").applyInArrow(relay, _PACKET_SCHEMA)


def _build_packets(
    entries: Entries, spec: MatchSpec, span: int, sender: int
) -> pa.RecordBatch:
    """Pack entries, routing each forwarded one to the range of ``span`` buckets that contains its target bucket."""
    composite_keys = combine_hashes(entries["key"].astype(np.uint64), entries["bucket"])
    settled, forwarded = map(
        np.flatnonzero, spec.thin(entries, KeyGroups(composite_keys))
    )
    span_ids = entries["bucket"][forwarded] // span
    order = np.argsort(
        span_ids.astype(np.min_scalar_type(span_ids.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(run_start_mask(span_ids[order]))
    # Salt the addresses to spread senders evenly within a span, and their settled entries across all tasks.
    salt = int(mix64(np.array([sender]))[0]) >> 1
    addresses = [
        salt,
        *(
            span_id * span + salt % span
            for span_id in span_ids[order[run_starts]].tolist()
        ),
    ]
    payload_fields = entries if span > 1 else spec.fields
    contents = [
        (settled, entries),
        *(
            (rows, payload_fields)
            for rows in np.split(forwarded[order], run_starts)[1:]
        ),
    ]
    packets = [
        b"".join(entries[name][rows].tobytes() for name in names)
        for rows, names in contents
    ]
    return pa.record_batch(
        {
            "address": addresses,
            "settled": np.arange(len(packets)) == 0,
            "packet": packets,
        }
    )


def _fields_with_bucket(spec: MatchSpec) -> Fields:
    """Return the entry fields plus ``bucket``, which only packets addressed to their final bucket omit."""
    return spec.fields | {"bucket": np.int32}


def _split_by_state(packets: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_settled = packets["settled"].to_numpy()
    return packets.filter(is_settled), packets.filter(~is_settled)


def _unpack_entries(packets: pa.Table, fields: Fields) -> Entries:
    entry_bytes = sum(np.dtype(dtype).itemsize for dtype in fields.values())
    parts = {name: [np.empty(0, dtype)] for name, dtype in fields.items()}
    for packet in packets["packet"]:
        buffer, offset = packet.as_buffer(), 0
        for name, dtype in fields.items():
            parts[name].append(
                np.frombuffer(buffer, dtype, buffer.size // entry_bytes, offset)
            )
            offset += parts[name][-1].nbytes
    return {name: np.concatenate(arrays) for name, arrays in parts.items()}
