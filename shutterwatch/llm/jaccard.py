"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Near-duplicate groups are found without enumerating their pairs, so cost is linear in the number of
exact and near duplicates.

1. Deduplicate documents with identical shingle sets.
2. Keep only signatures shared by multiple sets. Similar sets share at least a known number k of them, so each
   set drops its k - 1 most frequent (prefix filtering). This removes boilerplate without losing any match.
3. Assign the sets that share a signature to the *candidate group* of their pivot, the set with the
   smallest ID. Any two similar sets now have a candidate group in common.
4. Verify each group in bounded blocks by comparing the full sets. Each task skips pairs that are
   already connected and returns only the edges that merge components.
5. In groups with multiple blocks, verify the sets outside the largest component against all other
   blocks. Only this remainder has quadratic cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shutterwatch.llm.arrays import (
    KeyGroups,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from shutterwatch.llm.components import connected_components
from shutterwatch.llm.exchange import Entries, MatchSpec, find_matching_entries
from shutterwatch.llm.frames import (
    select_id_and_text,
    deduplicate_by_doc_id,
    prefilter_by_doc_id,
    stored,
)
from shutterwatch.llm.partenum import PartEnum, shingle_sets
from shutterwatch.llm.words import text_bytes, text_chunks
from shutterwatch.operators.joins import join_lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 1 << 18

# Minimum load counted for each set, which caps the number of small sets in a block.
_MIN_LOAD = 256
_SET_DIGEST_COLUMNS = ["set_id", "set_check"]
_DIGEST_SCHEMA = (
    "doc_id long, n_shingles long, set_id long, set_check long, needed array<long>"
)
_SHINGLE_SCHEMA = "node long, load long, shingles binary"
# Signature collisions only add candidates, so 32 bits within a bucket are enough.
_SIGNATURE_FIELDS = {"key": np.int32, "set_id": np.int64}


class JaccardJoin:
    """Similarity self-join over documents. The constructor eagerly finds and materializes the candidates.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Text that is
    null or has no words yields an empty set and never matches. Rows with a null ID are dropped, the rest are
    deduplicated by ID, and other columns are ignored. ``block_shingles`` controls the work per task and
    does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        if shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")
        self._docs = deduplicate_by_doc_id(docs)
        self._scheme = PartEnum(threshold)
        self._block_shingles = block_shingles
        texts = select_id_and_text(self._docs)
        compute_digests = partial(
            _compute_digest_batches, width=shingle_words, scheme=self._scheme
        )
        self._digests = stored(texts.mapInArrow(compute_digests, _DIGEST_SCHEMA))
        non_empty = self._digests.filter(F.col("n_shingles") > 0)
        self._sets = non_empty.groupBy(*_SET_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("node")
        )

        n_shingles = self._digests.agg(F.sum("n_shingles")).first()[0] or 0
        extract_signatures = partial(
            _extract_signatures, width=shingle_words, scheme=self._scheme
        )
        match_spec = MatchSpec(_SIGNATURE_FIELDS, _prune_signatures, _is_shared)
        shared_signatures = find_matching_entries(
            texts, extract_signatures, match_spec, self._scheme.estimate(n_shingles)
        )
        candidate_groups = _build_candidate_groups(
            _apply_prefix_filter(
                shared_signatures, non_empty.select("set_id", "needed").distinct()
            )
        )
        members = stored(
            candidate_groups.join(self._sets, "set_id").select(
                "pivot", "set_id", "node"
            )
        )

        candidate_ids = members.select(F.col("node").alias("doc_id"))
        candidate_texts = prefilter_by_doc_id(texts, candidate_ids).join(
            candidate_ids, "doc_id", "left_semi"
        )
        self._shingles = stored(
            candidate_texts.mapInArrow(
                partial(_compute_shingle_batches, width=shingle_words), _SHINGLE_SCHEMA
            )
        )
        self._members = members.join(self._shingles.select("node", "load"), "node")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each document.

        ``component_id`` is the smallest ID in the connected component; ``copy_of`` is the smallest with an identical set.
        """
        roots = connected_components(
            self._connecting_links(_blocks(self._members, self._block_shingles))
        )
        remaining_tiles = stored(
            _build_remaining_tiles(self._members, roots, self._block_shingles)
        )
        if not remaining_tiles.isEmpty():
            roots = connected_components(
                roots.unionByName(self._connecting_links(remaining_tiles))
            )
        return join_lookup(
            join_lookup(self._digests, self._sets, _SET_DIGEST_COLUMNS),
            roots,
            ["node"],
            spread_by="doc_id",
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "node", "doc_id").alias("component_id"),
            F.coalesce("node", "doc_id").alias("copy_of"),
        )

    def first_of_each_group(self) -> DataFrame:
        """Return the document with the smallest ID in each of the :meth:`groups`, preserving all columns."""
        duplicate_ids = (
            self.groups()
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        rows = self._docs.select("doc_id", F.struct("*").alias("row"))
        return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``doc_id`` (the smaller ID), ``other_doc_id`` and ``similarity``.

        Each set is identified by its ``copy_of``. Unlike :meth:`groups`, the output can be quadratic in size.
        """
        scheme = self._scheme

        def verify_pairs(table: pa.Table) -> pa.Table:
            tile = _Tile(table, scheme)
            nodes = table["node"].to_numpy()
            matches = [tile.similar_to(i, nodes > nodes[i]) for i in range(len(nodes))]
            match_indices, similarities = (
                np.concatenate(parts) for parts in zip(*matches)
            )
            doc_ids = np.repeat(nodes, [len(indices) for indices, _ in matches])
            return pa.table(
                {
                    "doc_id": doc_ids,
                    "other_doc_id": nodes[match_indices],
                    "similarity": similarities,
                }
            )

        blocks = _with_block_count(self._members, self._block_shingles).withColumn(
            "root", F.col("node")
        )
        tiles = _assign_to_tiles(
            blocks, _block_id(F.col("n_blocks")), F.col("n_blocks")
        )
        verified = self._with_sets(tiles).applyInArrow(
            verify_pairs, "doc_id long, other_doc_id long, similarity double"
        )
        return verified.distinct()

    def _connecting_links(self, tiles: DataFrame) -> DataFrame:
        scheme = self._scheme

        def merge_components(table: pa.Table) -> pa.Table:
            tile = _Tile(table, scheme)
            initial_roots = table["root"].to_numpy()
            roots = initial_roots.copy()
            for i in range(1, len(roots)):
                match_indices, _ = tile.similar_to(i, roots[:i] != roots[i])
                if len(match_indices):
                    connected_roots = np.append(roots[match_indices], roots[i])
                    roots[np.isin(roots, connected_roots)] = connected_roots.min()
            return pa.table(
                {
                    "node": initial_roots[initial_roots != roots],
                    "root": roots[initial_roots != roots],
                }
            )

        return self._with_sets(tiles).applyInArrow(
            merge_components, "node long, root long"
        )

    def _with_sets(self, tiles: DataFrame) -> GroupedData:
        return join_lookup(
            tiles, self._shingles.select("node", "shingles"), ["node"], "inner"
        ).groupBy("pivot", "tile")


class _Tile:
    """The shingle sets of one or two blocks, for exact comparison within a task."""

    def __init__(self, table: pa.Table, scheme: PartEnum):
        data, byte_offsets = text_bytes(table["shingles"].combine_chunks())
        _, codes, frequencies = np.unique(
            data.view(np.uint64), return_inverse=True, return_counts=True
        )
        # A shingle unique to one set is in no intersection, so a set's remaining shingles bound its overlap.
        is_common = frequencies[codes] > 1
        self._scheme = scheme
        self._n_codes = len(frequencies)
        self._sizes = np.diff(byte_offsets // 8)
        self._codes = codes[is_common]
        self._offsets = lengths_to_offsets(is_common)[byte_offsets // 8]
        self._n_common = np.diff(self._offsets)

    def similar_to(
        self, query_index: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and similarities of the sets in ``candidate_mask`` that match set ``query_index``."""
        candidates = np.flatnonzero(candidate_mask)
        query_size = self._sizes[query_index]
        max_overlaps = np.minimum(
            self._n_common[candidates], self._n_common[query_index]
        )
        candidates = candidates[
            self._scheme.is_similar(max_overlaps, self._sizes[candidates], query_size)
        ]
        in_query = np.zeros(self._n_codes, bool)
        in_query[
            self._codes[self._offsets[query_index] : self._offsets[query_index + 1]]
        ] = True
        hits = in_query[
            self._codes[
                concat_ranges(self._offsets[candidates], self._n_common[candidates])
            ]
        ]
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(self._n_common[candidates])[:-1], dtype=np.int64
        )
        is_match = self._scheme.is_similar(
            overlaps, self._sizes[candidates], query_size
        )
        return (
            candidates[is_match],
            (overlaps / (self._sizes[candidates] + query_size - overlaps))[is_match],
        )


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set as two int64 columns."""
    return np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets), np.int64
    ).reshape(-1, 2)


def _compute_digest_batches(
    batches: Iterator[pa.RecordBatch], width: int, scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        set_id, set_check = _digests(sets).T
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        required_counts = list_array(
            np.full(len(sets), 2), scheme.needed(sizes).ravel()
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "set_id": set_id,
                "set_check": set_check,
                "needed": required_counts,
            }
        )


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        loads = [max(len(shingles), _MIN_LOAD) for shingles in sets]
        yield pa.record_batch(
            {
                "node": chunk["doc_id"],
                "load": loads,
                "shingles": [shingles.tobytes() for shingles in sets],
            }
        )


def _extract_signatures(chunk: pa.RecordBatch, width: int, scheme: PartEnum) -> Entries:
    sets = shingle_sets(chunk["text"], width)
    set_ids, first_indices = np.unique(_digests(sets)[:, 0], return_index=True)
    keys, set_indices = scheme.signatures([sets[index] for index in first_indices])
    return {"route": keys, "key": keys, "set_id": set_ids[set_indices]}


def _prune_signatures(
    signatures: Entries, groups: KeyGroups
) -> tuple[np.ndarray, np.ndarray]:
    return _is_shared(signatures, groups), groups.one_each()


def _is_shared(signatures: Entries, groups: KeyGroups) -> np.ndarray:
    return groups.differ(signatures["set_id"])


def _apply_prefix_filter(
    shared_signatures: DataFrame, required_counts: DataFrame
) -> DataFrame:
    """Drop each set's ``needed - 1`` most frequent shared signatures; similar sets keep their rarest common one."""
    key = F.shiftleft(F.col("bucket").cast("long"), 32) + F.col("key")
    deduplicated = (
        shared_signatures.select(key.alias("key"), "set_id")
        .repartition("set_id")
        .distinct()
    )
    banded = deduplicated.withColumn(
        "band", F.getbit("key", F.lit(0)).cast("int")
    ).join(required_counts, "set_id")
    band_window = Window.partitionBy("set_id", "band")
    with_counts = banded.withColumns(
        {"needed": F.get("needed", "band"), "n_shared": F.count("*").over(band_window)}
    )
    eligible = stored(
        with_counts.filter(F.col("n_shared") >= F.col("needed")).drop("n_shared")
    )
    with_frequencies = join_lookup(
        eligible,
        eligible.groupBy("key").agg(F.count("*").alias("holders")),
        ["key"],
        "inner",
    )
    ranked = with_frequencies.withColumn(
        "rank", F.row_number().over(band_window.orderBy(F.desc("holders"), "key"))
    )
    return stored(
        ranked.filter(
            (F.col("rank") >= F.col("needed")) & (F.col("holders") > 1)
        ).select("key", "set_id")
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    pivots = signatures.groupBy("key").agg(
        F.min("set_id").alias("pivot"), F.count("*").alias("holders")
    )
    return (
        join_lookup(signatures, pivots.filter(F.col("holders") > 1), ["key"], "inner")
        .select("pivot", "set_id")
        .distinct()
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _with_block_count(members: DataFrame, block_shingles: int) -> DataFrame:
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum("load") / block_shingles).alias("n_blocks")
    )
    return join_lookup(members, block_counts, ["pivot"], "inner")


def _blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each candidate group into blocks, replicating the pivot to all to connect its near duplicates."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    assigned_block = F.array(_block_id(F.col("n_blocks")))
    tiles = F.when(F.col("set_id") == F.col("pivot"), all_blocks).otherwise(
        assigned_block
    )
    return _with_block_count(members, block_shingles).select(
        "pivot", F.explode(tiles).alias("tile"), "node", F.col("node").alias("root")
    )


def _build_remaining_tiles(
    members: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Pair each block of residual sets (those outside their group's largest component) with every other block."""
    labelled = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = labelled.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    loads = components.groupBy("pivot").agg(
        F.max(F.struct("load", "root")).alias("core"), F.sum("load").alias("total")
    )
    pending_groups = loads.filter(
        (F.col("total") > block_shingles) & (F.col("total") > F.col("core.load"))
    ).select(
        "pivot",
        F.col("core.root").alias("core"),
        F.ceil(F.col("core.load") / block_shingles).alias("core_blocks"),
        F.ceil((F.col("total") - F.col("core.load")) / block_shingles).alias(
            "stray_blocks"
        ),
    )
    is_residual = F.col("root") != F.col("core")
    residual_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_residual, _block_id(residual_blocks)).otherwise(
        residual_blocks + _block_id(core_blocks)
    )
    n_paired_blocks = F.when(is_residual, residual_blocks + core_blocks).otherwise(
        residual_blocks
    )
    return _assign_to_tiles(
        join_lookup(labelled, pending_groups, ["pivot"], "inner"),
        block,
        n_paired_blocks,
    )


def _assign_to_tiles(
    members: DataFrame, block: Column, n_paired_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its block with each of the first ``n_paired_blocks`` blocks."""
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("partner")
    paired = members.select("pivot", "node", "root", block.alias("block"), paired_block)
    return paired.select(
        "pivot", F.sort_array(F.array("block", "partner")).alias("tile"), "node", "root"
    )
