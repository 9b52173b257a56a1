"""A many-to-one lookup join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, tolerating hot keys such as a chain, mall or category.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle.
    A table that was just aggregated by the same keys does not, so a routing hash is added to the
    join keys to force one. Rows with a null key never match; ``spread_by`` names a column to salt
    them with.
    """
    key_hash = left_hash = F.xxhash64(*keys)
    if spread_by:
        has_null_key = reduce(or_, [F.isnull(key) for key in keys])
        left_hash = F.when(has_null_key, F.xxhash64(spread_by)).otherwise(key_hash)
    left_df = df.withColumn("_route", left_hash)
    right_df = lookup_df.withColumn("_route", key_hash)
    return left_df.join(right_df, [*keys, "_route"], how).drop("_route")
