"""Gradient-boosted trees for logistic loss, trained in about a hundred Spark jobs rather than several per tree.

With a small learning rate the loss changes slowly between trees, so trees are grown in batches. One pass
over all rows aggregates the histograms for a whole level of every tree in a batch, using the log odds
from the start of the batch. One more pass applies the trees sequentially to compute their leaf values.
Rows stay in their partitions; only per-bin or per-leaf sums are collected to the driver.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models.binning import Bins, BinnedBlock, newton_step
from shutterwatch.sources import folders

# Upper bound on the Hessian of the logistic loss per unit of sample weight.
_MAX_HESSIAN = 0.25
_ROUNDING_TOLERANCE = 1e-6

# Number of main-model trees per pilot step, and the minimum number of pilot steps before early stopping.
_PILOT_STRIDE = 8
_MIN_PILOT_STEPS = 40

# The batch size is half the current model size, clamped to this range (in pilot steps).
_BATCH_STEPS = (2, 16)
# Wide or deep trees use smaller batches to limit each level's histograms to about this many bins.
_BATCH_BINS = 1_000_000

# Target range of rows per partition. Each pass runs a task per partition, so overhead dominates for smaller ones.
_PARTITION_ROWS = (60_000, 500_000)
_BLOCK_ROWS = 70_000
# Blocks are already pickled. A serialized storage level would compress them and decompress them on every pass.
_BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class BoostingParams(Protocol):
    """Hyperparameters for gradient boosting."""

    max_trees: int
    max_depth: int
    learning_rate: float
    min_child_weight: float
    l2_penalty: float
    max_bins: int
    patience: int


class Trees(NamedTuple):
    """Arrays with one row per tree: splits in level order, leaf log odds, and the gain of each split."""

    splits: np.ndarray
    values: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble fitted on the sparse vectors in ``features``."""

    bins: Bins
    trees: Trees

    @classmethod
    def fit(
        cls, train_df: DataFrame, is_validation: Column, spec: BoostingParams
    ) -> BoostedTrees:
        """Fit on all rows of a DataFrame with ``id``, ``y``, ``weight`` and ``features``.

        A pilot model for early stopping is trained in the same passes, excluding the ``is_validation`` rows.
        Its validation loss determines how many trees are kept. Boosting follows nearly the same path at a
        higher learning rate, which makes the pilot cheap.
        """
        n_rows = train_df.count()
        df = train_df.select(
            "id",
            "y",
            "weight",
            is_validation.alias("held_back"),
            *_sparse_vector_columns(),
        )
        bins = Bins.fit(df, spec.max_bins, spec.min_child_weight / _MAX_HESSIAN)
        return cls(
            bins, _fit_boosted_trees(_blocks(df, n_rows, bins), n_rows, bins, spec)
        )

    def probability(self, vector_struct: Column | None = None) -> Column:
        """Return the class 1 probability for ``features``, or for a given struct of ``indices`` and ``values``."""
        bins, (splits, leaf_values, _) = self.bins, self.trees

        def log_odds(indices: pa.Array, feature_values: pa.Array) -> pa.Array:
            margins = np.zeros(len(indices))
            for tree_idx, leaves in enumerate(
                bins.leaves(bins.locate(indices, feature_values), splits)
            ):
                margins += leaf_values[tree_idx].take(leaves, mode="wrap")
            return pa.array(margins)

        return 1 / (
            1
            + F.exp(
                -F.arrow_udf(log_odds, "double")(*_sparse_vector_columns(vector_struct))
            )
        )

    def gains(self, n_features: int) -> list[float]:
        """Return the total split gain (loss reduction) for each feature."""
        features = np.append(self.bins.features, n_features)[self.trees.splits]
        return np.bincount(features.ravel(), self.trees.gains.ravel(), n_features + 1)[
            :-1
        ].tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees to a new JSON file."""
        arrays = {
            "features": self.bins.features,
            "edges": self.bins.edges,
            **self.trees._asdict(),
        }
        folders.write_json(
            spark, path, {name: array.tolist() for name, array in arrays.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Read trees written by :meth:`save`."""
        saved = folders.read_json(spark, path)
        bins = Bins(np.array(saved["features"], int), np.array(saved["edges"], float))
        return cls(bins, Trees(*[np.array(saved[name]) for name in Trees._fields]))


class _TreeBatch:
    """A batch of trees grown level-wise. ``nodes`` holds each tree's deepest node IDs; identical paths share an ID."""

    def __init__(
        self,
        bins: Bins,
        spec: BoostingParams,
        n_trees: int,
        learning_rate: float,
        root: np.ndarray,
    ):
        self.bins = bins
        self.spec = spec
        self.step = learning_rate
        self.histograms = root
        self.paths = np.zeros((1, 0), int)
        self.nodes = np.zeros((n_trees, 1), int)
        self.splits = self._choose_splits()

    def branch(self) -> np.ndarray:
        """Descend one level and return the path to the smaller child (by Hessian sum) of each distinct split."""
        width = self.bins.size + 1
        level_splits = self.splits[:, -self.nodes.shape[1] :]
        split_keys, key_idx = np.unique(
            (self.nodes * width + level_splits).ravel(), return_inverse=True
        )
        parents, splits = np.divmod(split_keys, width)
        is_right = (
            2 * self._right_sums(self.histograms)[parents, 1, splits]
            <= self.histograms[parents, 1, -1]
        )
        smaller, larger = (
            np.column_stack([self.paths[parents], 2 * splits + side])
            for side in (is_right, ~is_right)
        )
        children = key_idx[:, None] + len(split_keys) * (
            is_right[key_idx, None] != [False, True]
        )
        self.histograms, self.paths = self.histograms[parents], np.vstack(
            [smaller, larger]
        )
        self.nodes = children.reshape(len(self.nodes), -1)
        return smaller

    def split(self, child_histograms: np.ndarray) -> None:
        """Split the new level, given histograms for the paths from :meth:`branch`; derive siblings by subtraction."""
        self.histograms = np.vstack(
            [child_histograms, self.histograms - child_histograms]
        )
        self.splits = np.hstack([self.splits, self._choose_splits()])

    def finish(self, sums: np.ndarray) -> Trees:
        """Build the final trees from the gradient and Hessian sums of their leaves."""
        leaf_values = self.step * newton_step(sums, self.spec.l2_penalty)
        gains = []
        while sums.shape[-1] > 1:
            left, right = sums[..., ::2], sums[..., 1::2]
            gains.insert(0, np.maximum(self._gain(left, right), 0))
            sums = left + right
        return Trees(
            self.splits, leaf_values, self.step * (1 - self.step / 2) * np.hstack(gains)
        )

    def _choose_splits(self) -> np.ndarray:
        """Choose splits sequentially for trees sharing a node, updating the split feature's gradients after each."""
        nodes = self.nodes.ravel()
        histograms = self.histograms.copy()
        ends = self.bins.ends
        splits = np.full(len(nodes), self.bins.size)
        pending = np.arange(len(nodes))
        while len(pending):
            active, first_idx = np.unique(nodes[pending], return_index=True)
            right = self._right_sums(histograms[active])
            left = histograms[active, :, -1:] - right
            is_valid = np.minimum(left[:, 1], right[:, 1]) >= max(
                self.spec.min_child_weight, _ROUNDING_TOLERANCE
            )
            gains = np.where(is_valid, self._gain(left, right), 0)
            splittable = np.flatnonzero(gains.max(axis=1) > _ROUNDING_TOLERANCE)
            splits[pending[first_idx[splittable]]] = best_bins = gains[
                splittable
            ].argmax(axis=1)
            pending = np.delete(pending, first_idx)

            left = left[splittable, :, best_bins, None]
            right = right[splittable, :, best_bins, None]
            value_diff = newton_step(right, self.spec.l2_penalty) - newton_step(
                left, self.spec.l2_penalty
            )
            centered_side = (np.arange(self.bins.size) >= best_bins[:, None]) - right[
                :, 1
            ] / (left + right)[:, 1]
            margin_deltas = (
                self.step
                * value_diff
                * centered_side
                * (ends[:-1] == ends[best_bins, None])
            )
            histograms[active[splittable], 0, :-1] += (
                margin_deltas * histograms[active[splittable], 1, :-1]
            )
        return splits.reshape(self.nodes.shape)

    def _right_sums(self, histograms: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros_like(histograms)
        np.cumsum(histograms[..., :-1], axis=-1, out=prefix_sums[..., 1:])
        return prefix_sums[..., self.bins.ends] - prefix_sums

    def _gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def score_node(sums: np.ndarray) -> np.ndarray:
            return -sums[:, 0] * newton_step(sums, self.spec.l2_penalty)

        return score_node(left) + score_node(right) - score_node(left + right)


def _fit_boosted_trees(
    blocks: RDD, n_rows: int, bins: Bins, spec: BoostingParams
) -> Trees:
    pilot_learning_rate = min(_PILOT_STRIDE * spec.learning_rate, 1.0)
    stride = pilot_learning_rate / spec.learning_rate
    max_size = max(
        _BATCH_BINS // ((bins.size + 1) << (spec.max_depth - 1)), _PILOT_STRIDE
    )
    fitted_batches = []
    losses = []
    n_trees = 0
    last_split_step = 0
    # The first tree of each model uses a learning rate of 1.
    batch_configs = [(1, 1.0), (1, 1.0)]
    blocks.persist(_BLOCK_STORAGE)
    try:
        *roots, _ = _total(blocks, bins, _root_histograms_and_losses)
        while True:
            batches = [
                _TreeBatch(bins, spec, *config, root)
                for config, root in zip(batch_configs, roots)
            ]
            model, pilot = _grow_trees(
                blocks, bins, batches, spec.max_depth, spec.l2_penalty / n_rows
            )
            updates = [(trees.splits, trees.values) for trees in (model, pilot)]
            previous_blocks = blocks
            blocks = blocks.map(
                lambda arrays, updates=updates: BinnedBlock(bins, **arrays)
                .advanced(updates)
                .arrays()
            )
            *roots, new_losses = _total(
                blocks.persist(_BLOCK_STORAGE), bins, _root_histograms_and_losses
            )
            previous_blocks.unpersist()

            # Ignore pilot trees after the last one with a split, since they found nothing to fit.
            split_steps = len(losses) + np.flatnonzero(pilot.splits[:, 0] < bins.size)
            last_split_step = split_steps.max(initial=last_split_step)
            fitted_batches.append(model)
            losses.extend(new_losses)
            n_trees, best_step = n_trees + len(model.splits), int(
                np.argmin(losses[: last_split_step + 1])
            )
            stop_early = (
                len(losses) >= _MIN_PILOT_STEPS
                and (len(losses) - 1 - best_step) * stride >= spec.patience
            )
            if n_trees >= spec.max_trees or stop_early or not len(split_steps):
                return Trees(
                    *[
                        np.vstack(parts)[: 1 + round(best_step * stride)]
                        for parts in zip(*fitted_batches)
                    ]
                )

            size = min(
                math.ceil(np.clip(len(losses) // 2, *_BATCH_STEPS) * stride),
                max_size,
                spec.max_trees - n_trees,
            )
            pilot_size = 1 + math.ceil((n_trees + size - 1) / stride) - len(losses)
            batch_configs = [
                (size, spec.learning_rate),
                (max(pilot_size, 1), pilot_learning_rate),
            ]
    finally:
        blocks.unpersist()


def _grow_trees(
    blocks: RDD,
    bins: Bins,
    batches: Sequence[_TreeBatch],
    depth: int,
    l2_per_row: float,
) -> list[Trees]:
    """Grow one batch of trees per model to full depth, using one pass per level."""
    for _ in range(depth - 1):
        paths = list(enumerate(batch.branch() for batch in batches))
        totals = _total(
            blocks,
            bins,
            lambda block, paths=paths: [block.histograms(*args) for args in paths],
        )
        for batch, histograms in zip(batches, totals):
            batch.split(histograms)
    leaf_args = [
        (model_idx, batch.splits, batch.step) for model_idx, batch in enumerate(batches)
    ]
    totals = _total(
        blocks,
        bins,
        lambda block: [
            block.leaf_sums(*args, l2_per_row * len(block.y)) for args in leaf_args
        ],
    )
    return [batch.finish(sums) for batch, sums in zip(batches, totals)]


def _root_histograms_and_losses(block: BinnedBlock) -> list[np.ndarray]:
    """Return the root histograms of the main and pilot models, and the pilot's latest losses."""
    root = np.zeros((1, 0), int)
    return [block.histograms(0, root), block.histograms(1, root), block.losses[1]]


def _total(
    blocks: RDD, bins: Bins, compute_sums: Callable[[BinnedBlock], list[np.ndarray]]
) -> list[np.ndarray]:
    def aggregate_block(arrays: dict) -> list[np.ndarray]:
        _freeze_worker_gc()
        return compute_sums(BinnedBlock(bins, **arrays))

    return blocks.map(aggregate_block).reduce(
        lambda acc, sums: list(map(np.add, acc, sums))
    )


@cache
def _freeze_worker_gc() -> None:
    """Freeze existing objects so the worker's garbage collection after each task skips the loaded modules."""
    gc.freeze()


def _blocks(df: DataFrame, n_rows: int, bins: Bins) -> RDD:
    """Pack rows as :meth:`BinnedBlock.arrays`, shuffled by ID hash so all blocks have a similar distribution."""

    def serialize_block(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        binned, *columns = zip(*chunks)
        y, weight, is_validation = map(np.hstack, columns)
        block = BinnedBlock.of(
            bins, binned, y == 1, np.array([weight, weight * ~is_validation], float)
        )
        return pa.record_batch({"block": [pickle.dumps(block.arrays())]})

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("y", "weight", "held_back")
            ]
            chunks.append((bins.locate(batch["indices"], batch["values"]), *columns))
            if sum(len(chunk[1]) for chunk in chunks) >= _BLOCK_ROWS:
                yield serialize_block(chunks)
                chunks = []
        if chunks:
            yield serialize_block(chunks)

    max_partitions, min_partitions = (
        math.ceil(n_rows / size) for size in _PARTITION_ROWS
    )
    n_partitions = min(
        max(df.sparkSession.sparkContext.defaultParallelism, min_partitions),
        max_partitions,
    )
    shuffled_df = (
        df.repartition(n_partitions, "id")
        .sortWithinPartitions(F.xxhash64("id"), "id")
        .drop("id")
    )
    return shuffled_df.mapInArrow(pack_batches, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _sparse_vector_columns(vector_struct: Column | None = None) -> list[Column]:
    vector_struct = (
        F.unwrap_udt(F.col("features")) if vector_struct is None else vector_struct
    )
    return [vector_struct[name].alias(name) for name in ("indices", "values")]
