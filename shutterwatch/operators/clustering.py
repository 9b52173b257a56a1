"""K-means on unprojected latitude and longitude, either globally or per city."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.splits import SEED, shuffle_key
from shutterwatch.session import (
    broadcast_if_small,
    materialize,
    get_shuffle_partitions,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

NUM_CLUSTERS = 50
MAX_ITERATIONS = 300
SITES_PER_TILE = 8192

# A group has converged when updating its centres reduces its sum of squared distances by at most this fraction.
_CONVERGENCE_TOLERANCE = 1e-3
# Floating-point summation order varies between runs; rounding makes the centres reproducible.
_CENTER_DECIMALS = 10
_CENTER_BYTES = 40


def fit_centers(
    points: DataFrame, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Fit MLlib k-means and return ``cluster``, ``center_lat`` and ``center_lon`` for up to ``k`` centres."""
    sites = materialize(_aggregate_sites(points).sortWithinPartitions("lat", "lon"))
    centers = sites.select("lat", "lon").take(k + 1)
    if len(centers) > k:
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            seed=seed,
            initSteps=5,
            maxIter=MAX_ITERATIONS,
            tol=1e-7,
        )
        vectors = sites.select(
            array_to_vector(F.array("lat", "lon")).alias("features"), "weight"
        )
        centers = np.round(
            kmeans.fit(vectors).clusterCenters(), _CENTER_DECIMALS
        ).tolist()
    rows = [(cluster, *center) for cluster, center in enumerate(sorted(centers))]
    return create_local_dataframe(
        points.sparkSession, rows, "cluster int, center_lat double, center_lon double"
    )


def assign_clusters(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the ``cluster`` and coordinates of each point's nearest centre from :func:`fit_centers`."""
    center_coords = np.array([row[1:] for row in sorted(centers.collect())]).reshape(
        -1, 2
    )

    def find_nearest_center(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series(
            _squared_distances(lat.to_numpy(), lon.to_numpy(), *center_coords.T).argmin(
                axis=1
            )
        )

    assigned = points.withColumn(
        "cluster", F.pandas_udf(find_nearest_center, "int")("lat", "lon")
    )
    lat, lon = (
        F.get(F.lit(axis.tolist()).cast("array<double>"), F.col("cluster"))
        for axis in center_coords.T
    )
    return assigned.withColumns({"center_lat": lat, "center_lon": lon})


def cluster_groups(
    points: DataFrame,
    group_col: str,
    k: int = NUM_CLUSTERS,
    seed: int = SEED,
    tile_sites: int = SITES_PER_TILE,
) -> DataFrame:
    """Cluster each group's points independently and add a zero-based ``cluster`` column.

    Fitting MLlib per group would launch hundreds of jobs each, and the largest groups would not fit in one task.
    Instead, each group's distinct points (sites) are hashed into tiles of about ``tile_sites``. Centres are
    initialised from the first tile, then Lloyd's algorithm runs over all tiles of all groups. Regardless of size,
    a group converges once an iteration reduces its sum of squared distances by at most 0.1%.
    """
    tiles = materialize(
        _build_tiles(_aggregate_sites(points, group_col), group_col, seed, tile_sites)
    )
    first_tiles = tiles.where(F.col("tile") == 0)
    centers_bytes = first_tiles.count() * k * _CENTER_BYTES
    centers = materialize(_initialize_centers(first_tiles, group_col, k, seed))
    for _ in range(MAX_ITERATIONS):
        unconverged = centers.where("NOT is_settled")
        if unconverged.isEmpty():
            break
        updated = _update_centers(
            _members(tiles, broadcast_if_small(unconverged, centers_bytes), group_col),
            group_col,
        )
        centers = materialize(
            centers.where("is_settled").unionByName(updated).hint("rebalance")
        )
    else:
        log.warning(
            "Some groups' centres were still moving after %d iterations", MAX_ITERATIONS
        )
    join_keys = [group_col, "lat", "lon"]
    assignments = _members(tiles, broadcast_if_small(centers, centers_bytes), group_col)
    return join_lookup(
        points, assignments.select(*join_keys, "cluster"), join_keys, "inner"
    )


def _aggregate_sites(points: DataFrame, *group_cols: str) -> DataFrame:
    return points.groupBy(*group_cols, "lat", "lon").agg(
        F.count("*").cast("double").alias("weight")
    )


def _build_tiles(
    sites: DataFrame, group_col: str, seed: int, tile_sites: int
) -> DataFrame:
    """Hash sites into tiles, returning one row per group and ``tile`` with a sorted ``sites`` array."""
    tile_counts = sites.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile_sites).alias("n_tiles")
    )
    tile = F.pmod(shuffle_key(seed, "lat", "lon"), F.col("n_tiles"))
    tiled_sites = join_lookup(sites, tile_counts, [group_col], "inner").withColumn(
        "tile", tile
    )
    repartitioned = tiled_sites.repartition(
        get_shuffle_partitions(sites.sparkSession), group_col, "tile"
    )
    return repartitioned.groupBy(group_col, "tile").agg(
        _collect_sorted("lat", "lon", "weight").alias("sites")
    )


def _initialize_centers(
    tiles: DataFrame, group_col: str, k: int, seed: int
) -> DataFrame:
    """Run k-means++ and Lloyd's algorithm within each tile, so the full group needs few iterations."""

    def fit_kmeans(
        lat: np.ndarray, lon: np.ndarray, weight: np.ndarray
    ) -> list[np.ndarray]:
        rng = np.random.default_rng(seed)
        selected = []
        min_sq_dist = np.inf
        sampling_weights = weight
        while len(selected) < k and 0 < sampling_weights.sum() < np.inf:
            selected.append(
                rng.choice(len(lat), p=sampling_weights / sampling_weights.sum())
            )
            min_sq_dist = np.minimum(
                min_sq_dist,
                _squared_distances(
                    lat, lon, lat[selected[-1]], lon[selected[-1]]
                ).ravel(),
            )
            sampling_weights = weight * min_sq_dist

        centers = [lat[selected], lon[selected]]
        labels = None
        for _ in range(MAX_ITERATIONS):
            previous_labels = labels
            labels = _squared_distances(lat, lon, *centers).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            normalized_weight = weight / np.bincount(labels, weight)[labels]
            for axis, center in zip((lat, lon), centers):
                center += np.bincount(
                    labels, normalized_weight * (axis - center[labels]), len(center)
                )
        return centers

    def cluster_tiles(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_kmeans(*tile) for tile in zip(*columns)], columns=["lat", "lon"]
        )

    udf = F.pandas_udf(cluster_tiles, "lat array<double>, lon array<double>")
    fitted = tiles.withColumn("found", udf("sites.lat", "sites.lon", "sites.weight"))
    centers = F.arrays_zip("found.lat", "found.lon").alias("centers")
    return fitted.select(group_col, centers, F.lit(False).alias("is_settled"))


def _members(tiles: DataFrame, centers: DataFrame, group_col: str) -> DataFrame:
    """Return one row per site for the groups in ``centers``, with its nearest ``cluster`` and ``center``."""

    def assign_tiles(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [_squared_distances(*tile).argmin(axis=1) for tile in zip(*columns)]
        )

    labels = F.pandas_udf(assign_tiles, "array<int>")(
        "sites.lat", "sites.lon", "centers.lat", "centers.lon"
    )
    assigned = tiles.join(centers, group_col).withColumn("cluster", labels)
    exploded = assigned.select(
        group_col, "centers", F.inline_outer(F.arrays_zip("sites", "cluster"))
    )
    return exploded.select(
        group_col,
        "sites.*",
        "cluster",
        F.get("centers", F.col("cluster")).alias("center"),
    )


def _update_centers(assignments: DataFrame, group_col: str) -> DataFrame:
    """Run one update step of Lloyd's algorithm, averaging offsets from the centre for numerical stability."""
    offsets = assignments.selectExpr(
        group_col,
        "center.*",
        "weight",
        "lat - center.lat AS north",
        "lon - center.lon AS east",
    )
    clusters = offsets.groupBy(group_col, "lat", "lon").agg(
        F.sum("weight").alias("size"),
        F.expr("sum(weight * (north * north + east * east)) AS cost"),
        F.expr("sum(weight * north) / sum(weight) AS north"),
        F.expr("sum(weight * east) / sum(weight) AS east"),
    )
    cost_reduction = F.expr("sum(size * (north * north + east * east))")
    return clusters.groupBy(group_col).agg(
        _collect_sorted(
            F.expr("lat + north AS lat"), F.expr("lon + east AS lon")
        ).alias("centers"),
        (cost_reduction <= _CONVERGENCE_TOLERANCE * F.sum("cost")).alias("is_settled"),
    )


def _collect_sorted(*fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _squared_distances(
    lat: np.ndarray, lon: np.ndarray, center_lat: np.ndarray, center_lon: np.ndarray
) -> np.ndarray:
    """Return the squared distance matrix, with one row per point and one column per centre."""
    return (lat[:, None] - center_lat) ** 2 + (lon[:, None] - center_lon) ** 2
