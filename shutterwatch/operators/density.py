"""Count each point's neighbours within a radius without materialising point pairs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shutterwatch.functions.geo import EARTH_RADIUS_M, haversine_array, unit_vectors
from shutterwatch.operators.blocks import (
    DISTANCE_TOLERANCE_M,
    Blocks,
    cartesian_axes,
    build_block_index,
    squared_chord,
    squared_length,
)
from shutterwatch.operators.joins import join_lookup
from shutterwatch.session import materialize, get_shuffle_partitions

# Leaf blocks of 2**8 sites keep the matrix product for each block pair small.
_LEAF_BITS = 8
# One task compares a block with at most 2**10 others.
_PART_BITS = 10
# Cosines this close to the radius threshold are too imprecise, so fall back to the haversine distance.
_COSINE_TOLERANCE = 1e-14


def count_neighbors(points: DataFrame, radius_m: float) -> DataFrame:
    """Count the other points within the radius of each point (``id``, ``lat``, ``lon``) as ``neighbors``.

    Points with identical coordinates are aggregated into one weighted site. Block pairs entirely within
    the radius contribute their sizes directly; only pairs that straddle it are compared site by site.
    """
    sites = points.groupBy("lat", "lon").agg(F.count("*").alias("weight"))
    blocks = build_block_index(
        sites,
        ("lat", "lon"),
        ["lat", "lon"],
        cartesian_axes(),
        F.col("weight"),
        _LEAF_BITS,
    )
    block_sites = materialize(
        blocks.rows.groupBy("parent").agg(
            F.collect_list(F.struct(*sites.columns)).alias("sites")
        )
    )

    pairs = _with_sites(_block_pairs(blocks, radius_m), block_sites)
    pair_counts = pairs.withColumn(
        "found", _weight_within_radius(F.col("sites"), F.col("their_sites"), radius_m)
    )
    per_site = pair_counts.select(
        "counted", F.inline_outer(F.arrays_zip("sites", "found"))
    )
    neighbor_count = F.sum(F.col("counted") + F.col("found")) - 1
    counts = per_site.groupBy("sites.lat", "sites.lon").agg(
        neighbor_count.alias("neighbors")
    )
    return join_lookup(points, counts, ["lat", "lon"]).select("id", "neighbors")


def snap_points(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Snap points to a grid that changes distances by less than ``tolerance_m``. Not valid at the poles.

    This bounds the number of sites in a neighbourhood, regardless of how many places it contains.
    """
    lat_step = math.degrees(0.99 * tolerance_m / math.sqrt(2) / EARTH_RADIUS_M)
    lon_step = lat_step / F.cos(F.radians("lat"))
    lat_snapped = points.withColumn("lat", F.rint(F.col("lat") / lat_step) * lat_step)
    return lat_snapped.withColumn("lon", F.rint(F.col("lon") / lon_step) * lon_step)


def _block_pairs(blocks: Blocks, radius_m: float) -> DataFrame:
    """Return the leaf block pairs (``ours``, ``theirs``) that straddle the radius.

    The total size of blocks entirely within a block's radius is stored as ``counted`` in an extra row, which its
    children inherit. That row's ``theirs`` is a negative per-block sentinel, so it matches nothing and avoids join skew.
    """
    min_sq_dist = squared_length(
        "greatest(a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0}, 0D)"
    )
    max_sq_dist = squared_length(
        "greatest(a.max_{0} - b.min_{0}, b.max_{0} - a.min_{0})"
    )
    is_candidate = min_sq_dist <= squared_chord(F.lit(radius_m), DISTANCE_TOLERANCE_M)
    is_fully_within = max_sq_dist <= squared_chord(
        F.lit(radius_m), -DISTANCE_TOLERANCE_M
    )

    roots = blocks.rows.sparkSession.range(blocks.n_roots).toDF("ours")
    pairs = roots.select(
        "ours", blocks.each_root().alias("theirs"), F.lit(0).alias("counted")
    )
    for level in blocks.levels:
        left, right = (level.select(F.struct("*").alias(side)) for side in "ab")
        children = (
            pairs.join(left, F.col("ours") == F.col("a.parent"))
            .join(right, (F.col("theirs") == F.col("b.parent")) & is_candidate, "left")
            .select(
                F.col("a.block").alias("ours"),
                F.when(~is_fully_within, F.col("b.block"))
                .otherwise(-1 - F.col("a.block"))
                .alias("theirs"),
                F.when(is_fully_within, F.col("b.size"))
                .otherwise(F.col("counted"))
                .alias("counted"),
            )
        )
        pairs = children.groupBy("ours", "theirs").agg(
            F.sum("counted").alias("counted")
        )
        pairs = pairs.where((F.col("theirs") >= 0) | (F.col("counted") > 0))
    return pairs


def _with_sites(pairs: DataFrame, block_sites: DataFrame) -> DataFrame:
    """Add both blocks' site arrays as ``sites`` and ``their_sites``.

    A block spanning a jump in the space-filling curve may pair with a whole city, so its pairs are split to limit skew.
    """
    bucketed_pairs = pairs.withColumn("part", F.shiftright("theirs", _PART_BITS))
    left = (
        bucketed_pairs.select("ours", "part")
        .distinct()
        .join(block_sites.toDF("ours", "sites"), "ours")
    )
    right = bucketed_pairs.join(
        block_sites.toDF("theirs", "their_sites"), "theirs", "left"
    )
    return right.repartition(
        get_shuffle_partitions(pairs.sparkSession), "ours", "part"
    ).join(left, ["ours", "part"])


def _weight_within_radius(
    left_sites: Column, right_sites: Column, radius_m: float
) -> Column:
    """For each of ``left_sites``, sum the weights of the ``right_sites`` within the radius."""
    outer_cosine = (
        math.cos(min((radius_m + DISTANCE_TOLERANCE_M) / EARTH_RADIUS_M, math.pi))
        - _COSINE_TOLERANCE
    )
    inner_cosine = (
        math.cos(min(max(radius_m - DISTANCE_TOLERANCE_M, 0) / EARTH_RADIUS_M, math.pi))
        + _COSINE_TOLERANCE
    )

    def sum_weights(left_lat, left_lon, right_lat, right_lon, weight) -> np.ndarray:
        if weight is None:
            return np.zeros(len(left_lat), np.int64)
        cosines = unit_vectors(left_lat, left_lon).T @ unit_vectors(
            right_lat, right_lon
        )
        is_near = cosines >= outer_cosine
        is_borderline = is_near & (cosines < inner_cosine)
        if is_borderline.any():
            i, j = is_borderline.nonzero()
            is_near[i, j] = (
                haversine_array(
                    left_lat[i], left_lon[i], right_lat[j], right_lon[j]
                ).round(6)
                <= radius_m
            )
        return (is_near @ weight.astype(float)).astype(np.int64)

    def sum_weights_batch(*columns: pd.Series) -> pd.Series:
        return pd.Series([sum_weights(*pair) for pair in zip(*columns)])

    udf = F.pandas_udf(sum_weights_batch, ArrayType(LongType()))
    return udf(
        left_sites["lat"],
        left_sites["lon"],
        right_sites["lat"],
        right_sites["lon"],
        right_sites["weight"],
    )
