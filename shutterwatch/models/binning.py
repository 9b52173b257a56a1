"""Feature binning and per-block gradient and Hessian aggregation for histogram-based gradient boosting."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Low-cardinality features are bundled for aggregation, up to this many bin combinations per bundle.
_MAX_COMBINATIONS = 256
# Batch sizes are chosen so that the working set fits in a core's cache.
_LEAF_BATCH_SIZE = 300_000
_CHUNK_ROWS = 12_000


@dataclass(frozen=True)
class Bins:
    """The concatenated bins of all features. Bin ``b`` holds the values of ``features[b]`` above ``edges[b]``.

    A split at ``b`` sends that bin and the feature's higher bins to the right child; rows missing the feature
    go left. The index after the last bin, :attr:`size`, is a sentinel for "no bin" and "no split".
    """

    features: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, max_bins: int, min_weight: float) -> Bins:
        """Fit weighted quantile bins to the sparse vectors in ``indices`` and ``values``.

        Features whose total row weight is below ``min_weight`` are dropped.
        """
        entries = df.select(
            F.inline(F.arrays_zip("indices", "values")).alias("feature", "value"),
            "weight",
        )
        weights = entries.groupBy("feature", "value").agg(
            F.sum("weight").alias("weight")
        )
        feature_window = Window.partitionBy("feature")
        ordered_window = feature_window.orderBy("value")
        total_weight = F.sum("weight").over(feature_window)
        preceding_weight = F.sum("weight").over(ordered_window) - F.col("weight")
        is_low_cardinality = F.count("*").over(feature_window) <= max_bins
        quantile = F.when(is_low_cardinality, F.col("value")).otherwise(
            F.floor(F.try_divide(preceding_weight, total_weight) * max_bins)
        )
        bucketed = weights.withColumns(
            {"quantile": quantile, "total": total_weight}
        ).filter(F.col("total") >= min_weight)
        edge = F.coalesce(
            (F.lag("value").over(ordered_window) + F.col("value")) / 2,
            F.lit(float(np.finfo(float).min)),
        )
        is_first = ~F.col("quantile").eqNullSafe(F.lag("quantile").over(ordered_window))
        bin_rows = sorted(
            bucketed.select("feature", edge, is_first.alias("is_first"))
            .filter("is_first")
            .collect()
        )
        return cls(
            np.array([row[0] for row in bin_rows], int),
            np.array([row[1] for row in bin_rows], float),
        )

    @property
    def size(self) -> int:
        """The total number of bins."""
        return len(self.features)

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end index of the feature's bins, for each split."""
        return np.append(
            np.searchsorted(self.features, self.features, "right"), self.size
        )

    def locate(self, indices: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Map sparse vectors to a matrix of bin indices, with one column per vector and one row per entry position."""
        lengths = indices.value_lengths().to_numpy()
        features = indices.flatten().to_numpy()
        # Complex numbers sort by their real part first, so this searches by (feature, value).
        bin_indices = (
            np.searchsorted(
                self.features + 1j * self.edges,
                features + 1j * values.flatten().to_numpy(),
            )
            - 1
        )
        bin_indices[np.append(self.features, -1)[bin_indices] != features] = self.size
        binned = np.full(
            (len(lengths), lengths.max(initial=1)),
            self.size,
            np.min_scalar_type(self.size),
        )
        binned[np.arange(binned.shape[1]) < lengths[:, None]] = bin_indices
        return np.ascontiguousarray(binned.T)

    def sides(
        self, binned: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one bitmap of the rows that go right per distinct split, and the bitmap index of each split."""
        min_bin = binned.min(axis=1, initial=self.size)
        max_bin = binned.max(axis=1, initial=0)
        ends = self.ends
        unique_splits, bitmap_indices = np.unique(splits, return_inverse=True)
        bitmaps = np.zeros(
            (len(unique_splits), math.ceil(binned.shape[1] / 8)), np.uint8
        )
        for bitmap_index, position in np.argwhere(
            (min_bin < ends[unique_splits, None]) & (max_bin >= unique_splits[:, None])
        ).tolist():
            split = int(unique_splits[bitmap_index])
            goes_right = binned[position] >= split
            if max_bin[position] >= ends[split]:
                goes_right &= binned[position] < int(ends[split])
            bitmaps[bitmap_index] |= np.packbits(goes_right)
        return bitmaps, bitmap_indices.reshape(splits.shape)

    def leaves(self, binned: np.ndarray, splits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time. ``splits[t]`` holds tree ``t`` in level order.

        A row's branch decisions form the bits of its leaf index. Decisions are bit-packed, eight rows per byte,
        and evaluated for several trees at once.
        """
        (bitmaps, bitmap_indices), n_rows, n_internal_nodes = (
            self.sides(binned, splits),
            binned.shape[1],
            splits.shape[1],
        )
        trees_per_batch = math.ceil(_LEAF_BATCH_SIZE / max(n_rows, n_internal_nodes))
        for start in range(0, len(splits), trees_per_batch):
            nodes = bitmap_indices[start : start + trees_per_batch].T
            decisions = []
            leaves = np.zeros(
                (nodes.shape[1], n_rows), np.min_scalar_type(n_internal_nodes)
            )
            for level in range(n_internal_nodes.bit_length()):
                decision = bitmaps[nodes[2**level - 1 : 2 ** (level + 1) - 1]]
                for ancestor_decision in decisions:
                    left = decision[: len(decision) // 2]
                    right = decision[len(decision) // 2 :]
                    decision = left ^ (ancestor_decision & (left ^ right))
                decisions.append(decision)
                leaves += leaves
                leaves += np.unpackbits(decision[0], axis=1, count=n_rows)
            yield from (tree_leaves.astype(np.intp) for tree_leaves in leaves)


@dataclass(frozen=True)
class BinnedBlock:
    """A block of binned rows, with sample ``weights`` and log-odds (``margins``) for each model being trained.

    ``codes`` holds the ids of each row's bin combinations; combination ``owners[i]`` contains bin ``members[i]``.
    ``losses`` holds each model's loss on its held-out rows after each of its most recently added trees.
    """

    bins: Bins
    binned: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    members: np.ndarray
    y: np.ndarray
    weights: np.ndarray
    margins: np.ndarray
    losses: Sequence[np.ndarray]

    @classmethod
    def of(
        cls,
        bins: Bins,
        batches: Sequence[np.ndarray],
        y: np.ndarray,
        weights: np.ndarray,
    ) -> BinnedBlock:
        """Build the initial block, with zero margins, from batches returned by :meth:`Bins.locate`."""
        width = max(map(len, batches))
        binned = np.hstack(
            [
                np.pad(
                    batch, ((0, width - len(batch)), (0, 0)), constant_values=bins.size
                )
                for batch in batches
            ]
        )
        bundles = []
        for bin_indices in binned:
            bundles.append((*_factorize(bin_indices), [bin_indices]))
            if len(bundles) > 1 and all(
                len(representatives) <= _MAX_COMBINATIONS
                for _, representatives, _ in bundles[-2:]
            ):
                (bundle_codes, _, bundle_bins), (new_codes, _, _) = bundles[-2:]
                merged_codes, representatives = _factorize(
                    bundle_codes * _MAX_COMBINATIONS + new_codes
                )
                if len(representatives) <= _MAX_COMBINATIONS:
                    bundles[-2:] = [
                        (merged_codes, representatives, [*bundle_bins, bin_indices])
                    ]

        codes = []
        combination_ids = []
        member_bins = []
        offset = 0
        for bundle_codes, representatives, bundle_bins in bundles:
            codes.append(offset + bundle_codes)
            combination_ids += [offset + np.arange(len(representatives))] * len(
                bundle_bins
            )
            member_bins += [bin_indices[representatives] for bin_indices in bundle_bins]
            offset += len(representatives)
        combinations = (
            np.array(codes, np.min_scalar_type(offset)),
            np.hstack(combination_ids),
            np.hstack(member_bins, dtype=np.intp),
        )
        return cls(
            bins,
            binned,
            *combinations,
            y,
            weights,
            np.zeros_like(weights),
            [np.zeros(0)] * len(weights),
        )

    def arrays(self) -> dict:
        """Return all fields except ``bins``. Spark stores this form because it deserializes without this package."""
        return {name: value for name, value in vars(self).items() if name != "bins"}

    def histograms(self, model_index: int, paths: np.ndarray) -> np.ndarray:
        """Return each node's gradient and Hessian sums per bin, with the node totals in the last position.

        A node's path lists its branch decisions, each encoded as ``2 * split``, plus 1 for the right branch.
        """
        (bitmaps, bitmap_indices), size = (
            self.bins.sides(self.binned, paths // 2),
            self.bins.size + 1,
        )
        derivatives = _gradients_and_hessians(
            self.margins[model_index], self.y, self.weights[model_index]
        )
        invert_masks = np.where(paths % 2, 0, 255).astype(np.uint8)[..., None]
        sums = np.zeros((len(paths), size), complex)
        node_by_bitmap = {}
        for node, histogram in enumerate(sums):
            row_bitmap = np.bitwise_and.reduce(
                bitmaps[bitmap_indices[node]] ^ invert_masks[node]
            )
            # Reordered splits or redundant features can select the same rows, so reuse their histogram.
            cached_node = node_by_bitmap.setdefault(row_bitmap.tobytes(), node)
            if cached_node < node:
                histogram[:] = sums[cached_node]
            else:
                self._add_rows(
                    histogram,
                    np.flatnonzero(
                        np.unpackbits(row_bitmap, count=len(self.y)).view(bool)
                    ),
                    derivatives,
                )
        return np.stack([sums.real, sums.imag], axis=1)

    def leaf_sums(
        self,
        model_index: int,
        splits: np.ndarray,
        learning_rate: float,
        l2_penalty: float,
    ) -> np.ndarray:
        """Return each tree's gradient and Hessian sums per leaf, applying block-local Newton steps between trees."""
        margins = self.margins[model_index].copy()
        n_leaves = splits.shape[1] + 1
        sums = np.zeros((len(splits), 2, n_leaves))
        y = self.y.astype(float)
        weights = self.weights[model_index]
        chunks = [
            slice(start, start + _CHUNK_ROWS) for start in range(0, len(y), _CHUNK_ROWS)
        ]
        for tree, leaves in enumerate(self.bins.leaves(self.binned, splits)):
            leaf_totals = np.zeros(n_leaves, complex)
            for chunk in chunks:
                np.add.at(
                    leaf_totals,
                    leaves[chunk],
                    _gradients_and_hessians(margins[chunk], y[chunk], weights[chunk]),
                )
            sums[tree] = leaf_totals.real, leaf_totals.imag
            margins += (learning_rate * newton_step(sums[tree], l2_penalty)).take(
                leaves, mode="wrap"
            )
        return sums

    def advanced(self, trees: Sequence[tuple[np.ndarray, np.ndarray]]) -> BinnedBlock:
        """Return a copy with margins and losses updated for each model's new trees, given as (splits, leaf values)."""
        margins, losses = self.margins.copy(), []
        for model_margins, weights, (splits, leaf_values) in zip(
            margins, self.weights, trees, strict=True
        ):
            holdout_rows = np.flatnonzero(weights == 0)
            signs = 1.0 - 2 * self.y[holdout_rows]
            holdout_weights = self.weights[:, holdout_rows].max(axis=0)
            losses.append(np.zeros(len(splits)))
            for tree, leaves in enumerate(self.bins.leaves(self.binned, splits)):
                model_margins += leaf_values[tree].take(leaves, mode="wrap")
                losses[-1][tree] = (
                    holdout_weights
                    * np.logaddexp(0, signs * model_margins[holdout_rows])
                ).sum()
        return replace(self, margins=margins, losses=losses)

    def _add_rows(
        self, histogram: np.ndarray, row_indices: np.ndarray, derivatives: np.ndarray
    ) -> None:
        row_derivatives = derivatives.take(row_indices, mode="wrap")
        combination_sums = np.zeros(self.owners[-1] + 1, complex)
        for bundle_codes in self.codes:
            np.add.at(
                combination_sums,
                bundle_codes.take(row_indices, mode="wrap").astype(np.intp),
                row_derivatives,
            )
        np.add.at(
            histogram, self.members, combination_sums.take(self.owners, mode="wrap")
        )
        histogram[-1] = complex(row_derivatives.real.sum(), row_derivatives.imag.sum())


def newton_step(sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the L2-regularized Newton update to the log-odds, given gradient and Hessian sums along axis -2."""
    return -sums[..., 0, :] / np.maximum(
        sums[..., 1, :] + l2_penalty, np.finfo(float).eps
    )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank and a representative row index for each distinct key.

    Keys are small integers, so a lookup table avoids sorting.
    """
    keys = keys.astype(np.intp, copy=False)
    row_by_key = np.full(keys.max(initial=0) + 1, -1)
    row_by_key[keys] = np.arange(len(keys))
    return (np.cumsum(row_by_key >= 0) - 1)[keys], row_by_key[row_by_key >= 0]


def _gradients_and_hessians(
    margins: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each row's log loss gradient and Hessian, packed into a complex number so one addition sums both.

    This runs once per tree, so it uses in-place operations to limit allocations.
    """
    probabilities = np.negative(margins)
    derivatives = np.empty(len(margins), complex)
    np.exp(probabilities, out=probabilities)
    probabilities += 1
    np.divide(1, probabilities, out=probabilities)
    factor = probabilities - y
    np.multiply(factor, weights, out=derivatives.real)
    np.subtract(1, probabilities, out=factor)
    factor *= probabilities
    np.multiply(factor, weights, out=derivatives.imag)
    return derivatives
