"""Exact ranks and running totals that avoid shuffling an entire group to one task.

A plain window sorts each group in a single task. Here the sort order is split into contiguous slices;
each slice is summed independently, and only the slice totals are accumulated across the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterwatch.session import materialize

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    increments: Mapping[str, Column],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add each increment's running total within the group as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must be unique within a group, and group columns must not be null. ``slice_by`` is an
    expression that is non-decreasing in that order and splits the rows evenly. If it is omitted, slices
    come from range partitioning, which is materialized because its boundaries depend on sampling.
    """
    if slice_by is None:
        sliced = materialize(
            df.repartitionByRange(*group_cols, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
    else:
        sliced = df.withColumn("_slice", slice_by)
    slice_keys = [*group_cols, "_slice"]

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *[F.sum(column).alias(name) for name, column in increments.items()]
    )
    offsets = slice_totals.select(
        *slice_keys,
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_{name}_offset"
            )
            for name in increments
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in increments],
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"_{name}_offset") + F.sum(column).over(running_window)
        for name, column in increments.items()
    }
    return (
        sliced.join(offsets, slice_keys)
        .withColumns(totals)
        .drop("_slice", *[f"_{name}_offset" for name in increments])
    )


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must be unique within a group."""
    return with_running_totals(df, group_cols, order_by, {rank_col: F.lit(1)}).drop(
        f"{rank_col}_total"
    )


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add a global row number using a single shuffle. Returns the ranked DataFrame and its row count."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        rank_col: F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )
    slice_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
            initial=start,
        )
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return sorted_df.withColumn(rank_col, offset + F.col(rank_col)).drop("_slice"), sum(
        slice_sizes.values()
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based rank.

    Up to the window group limit threshold (1,000 rows by default), Spark trims each group before
    the shuffle, so a plain window is safe.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = rank_in_groups(df, group_cols, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
