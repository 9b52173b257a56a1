"""Nested blocks of nearby rows, on which the spatial joins work from coarse to fine.

A fixed grid breaks down where a mall or a city centre puts a large share of all places into one
cell. Here rows are sorted along a Z-order curve and cut into blocks of equal size instead, 16 of
which form a block of the next level, and so on. A join on a block's number thus has a bounded
number of partners, however dense the data, and a block's bounds tell whether it need be opened.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions import geo
from shutterwatch.operators.ranking import rank_all
from shutterwatch.session import broadcast_if_small, materialize

AXES = ("x", "y", "z")
FAN_OUT_BITS = 4

# Bounds are widened by this much, which exceeds all rounding; the rows themselves are tested exactly.
DISTANCE_TOLERANCE_M = 1e-5

# A generous size of one block's summary, for deciding which levels are small enough to broadcast.
_SUMMARY_BYTES = 256


@dataclass(frozen=True)
class Blocks:
    """Rows, and one table of block summaries per level, coarsest first.

    A summary has ``block``, ``size``, and ``min_*`` and ``max_*`` of some columns. Rows and summaries
    name the block that they belong to in ``parent``; the first level's parents are the ``n_roots`` roots.
    """

    rows: DataFrame
    levels: list[DataFrame]
    n_roots: int

    def each_root(self) -> Column:
        """A generator of the one or two root numbers."""
        return F.explode(F.expr(f"sequence(0L, {self.n_roots - 1}L)"))


def build_block_index(
    rows: DataFrame,
    position: tuple[str, str],
    order: Sequence[str],
    derived: Mapping[str, Column] | None = None,
    size: Column | None = None,
    leaf_bits: int = FAN_OUT_BITS,
) -> Blocks:
    """Sort rows by their ``position`` (latitude, longitude) and then ``order``, ``2**leaf_bits`` to a block.

    Summaries bound the columns in ``order`` and the ``derived`` ones, which are added to the rows,
    and sum up the rows' ``size``, by default 1.
    """
    derived = derived or {}
    along_curve = geo.with_z_order(rows, *map(F.col, position), "curve")
    ordered, count = rank_all(along_curve, ["curve", *order], "row", start=0)
    ordered = ordered.withColumns(
        {"parent": F.shiftright("row", leaf_bits), **derived}
    ).drop("curve", "row")

    def blocks_at(height: int) -> int:
        return (max(count - 1, 0) >> (leaf_bits + FAN_OUT_BITS * height)) + 1

    depth = 1
    while blocks_at(depth) > 2:
        depth += 1

    bounds = {
        f"{pick.__name__}_{name}": (pick, name)
        for name in (*order, *derived)
        for pick in (F.min, F.max)
    }
    leaves = ordered.groupBy("parent").agg(
        F.sum(F.lit(1) if size is None else size).alias("size"),
        *[pick(name).alias(bound) for bound, (pick, name) in bounds.items()],
    )
    lineage = F.array(
        *[F.shiftright("parent", FAN_OUT_BITS * height) for height in range(depth)]
    )
    summaries = materialize(
        leaves.select("size", *bounds, F.posexplode(lineage).alias("height", "block"))
        .groupBy("height", "block")
        .agg(
            F.sum("size").alias("size"),
            *[pick(bound).alias(bound) for bound, (pick, _) in bounds.items()],
        )
        .withColumn("parent", F.shiftright("block", FAN_OUT_BITS))
    )
    levels = []
    for height in reversed(range(depth)):
        level = summaries.filter(F.col("height") == height).drop("height")
        levels.append(broadcast_if_small(level, blocks_at(height) * _SUMMARY_BYTES))
    return Blocks(ordered, levels, blocks_at(depth))


def cartesian_axes(prefix: str = "") -> dict[str, Column]:
    """The Earth-centred coordinates of ``lat`` and ``lon``, named by prefix and axis."""
    return {
        prefix + axis: value
        for axis, value in zip(AXES, geo.to_cartesian(F.col("lat"), F.col("lon")))
    }


def squared_length(gap: str) -> Column:
    """The squared length of a vector, given as one SQL expression in which ``{0}`` stands for the axis."""
    return F.expr(" + ".join(f"({gap}) * ({gap})".format(axis) for axis in AXES))


def squared_chord(arc_m: Column, slack_m: float) -> Column:
    """What :func:`squared_length` is compared with; negative if a negative slack outweighs the chord."""
    chord = geo.arc_to_chord(arc_m) + slack_m
    return chord * F.abs(chord)
