"""Stratified random splits with exact class proportions.

Rows are ordered by a seeded hash of their key, so splits are independent of row order and
partitioning, and deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.operators.ranking import with_running_totals, top_n_per_group

SEED = 42
NUM_FOLDS = 5
TEST_FRACTION = 0.2

# The leading hash bits split each stratum evenly into 4,096 buckets, which are ranked separately.
_SLICE_BITS = 12


def shuffle_key(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random hash of the key columns."""
    return F.xxhash64(F.lit(seed), *keys)


def with_holdout(
    df: DataFrame,
    key: str = "id",
    strata: Sequence[str] = ("y",),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_share`` of each stratum (rounded to the nearest row), else ``train``."""
    is_test = F.col("_draw") <= F.floor(F.col("_draw_total") * test_share + 0.5)
    split = F.when(is_test, "test").otherwise("train")
    return _with_random_rank(df, key, strata, seed).select(
        *df.columns, split.alias("split")
    )


def with_folds(
    df: DataFrame,
    key: str = "id",
    strata: Sequence[str] = ("y",),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a stratum, fold sizes differ by at most one."""
    fold = ((F.col("_draw") - 1) % folds).cast("int")
    return _with_random_rank(df, key, strata, seed).select(
        *df.columns, fold.alias("fold")
    )


def downsample_stratified(
    df: DataFrame,
    size: int,
    key: str = "id",
    strata: Sequence[str] = ("y",),
    seed: int = SEED,
) -> DataFrame:
    """Downsample to about ``size`` rows by keeping the same fraction of each stratum.

    Per-stratum counts are rounded down, with a minimum of one row. An input with at most ``size``
    rows is returned unchanged.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    stratum_limit = F.greatest(F.expr(f"_draw_total * {size} DIV {n_rows}"), F.lit(1))
    return (
        _with_random_rank(df, key, strata, seed)
        .filter(F.col("_draw") <= stratum_limit)
        .select(*df.columns)
    )


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], size: int, key: str = "id", seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` rows uniformly from each stratum, numbered from 1 in the ``slot`` column."""
    return top_n_per_group(df, strata, [shuffle_key(seed, key), key], size, "slot")


def _with_random_rank(
    df: DataFrame, key: str, strata: Sequence[str], seed: int
) -> DataFrame:
    key_hash = shuffle_key(seed, key)
    return with_running_totals(
        df,
        strata,
        [key_hash, key],
        {"_draw": F.lit(1)},
        F.shiftright(key_hash, 64 - _SLICE_BITS),
    )
