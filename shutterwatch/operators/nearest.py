"""A k-nearest-neighbor join between two large tables.

Queries and targets are sorted together along a Z-order curve, and each curve segment is searched
locally. Nearly all local results are provably final, because their bounding circle lies entirely
within the segment. The remaining queries are searched again against all targets near that circle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.geo import (
    EARTH_RADIUS_M,
    haversine_array,
    is_valid_coordinate,
    unit_vectors,
    with_z_order,
)
from shutterwatch.operators.blocks import AXES, DISTANCE_TOLERANCE_M, cartesian_axes
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.proximity import find_within_radius
from shutterwatch.session import materialize, get_shuffle_partitions

# Number of consecutive queries compared with their nearby targets in one matrix multiplication.
_QUERY_BATCH_SIZE = 64


def find_nearest_neighbors(
    queries: DataFrame, targets: DataFrame, radius_m: float, k: int
) -> DataFrame:
    """Find each query's ``k`` nearest targets within the radius. Longitudes must lie within -180..180.

    Queries need ``query_id``, ``lat``, ``lon``; targets need ``id``, ``lat``, ``lon``. Returns ``query_id``,
    ``id``, ``distance`` in metres and a 1-based ``rank`` ordered by distance, then id.
    """
    targets = targets.select("id", "lat", "lon")
    points = queries.select("query_id", "lat", "lon").unionByName(
        targets, allowMissingColumns=True
    )
    # Materialize because range partitioning reads its input twice and the points may be costly to decode.
    indexed_points = materialize(
        with_z_order(points, F.col("lat"), F.col("lon"), "curve")
    )
    local_results = materialize(
        _with_is_final(_search_curve_segments(indexed_points, radius_m, k))
    )
    fallback_results = _search_all_targets(
        local_results.filter("NOT is_final"), targets, radius_m, k
    )
    return (
        local_results.filter("is_final")
        .unionByName(fallback_results)
        .select("query_id", F.inline("found"))
    )


def _search_all_targets(
    local_results: DataFrame, targets: DataFrame, radius_m: float, k: int
) -> DataFrame:
    """Recompute ``found`` against all targets. Queries with the same coordinates share one search."""
    coord_cols = ["lat", "lon"]
    searches = (
        local_results.groupBy(*coord_cols)
        .agg(F.min("radius_m").alias("radius_m"))
        .withColumn("query_id", F.struct(*coord_cols))
    )
    nearby_targets = _prefilter_targets(searches, targets, radius_m)
    by_coords = find_within_radius(searches, nearby_targets, k).groupBy(
        "query_id.lat", "query_id.lon"
    )
    neighbors = by_coords.agg(
        F.collect_list(F.struct("id", "distance", "rank")).alias("found")
    )
    return join_lookup(local_results.drop("found"), neighbors, coord_cols, "inner")


def _prefilter_targets(
    searches: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Keep the targets in 3D grid cells touched by any search circle. Cells are sized to the maximum radius."""
    cell_size = radius_m + 1
    padded_radius = F.col("radius_m") + DISTANCE_TOLERANCE_M
    search_cells = searches
    for axis, value in cartesian_axes().items():
        cell_range = F.sequence(
            F.floor((value - padded_radius) / cell_size),
            F.floor((value + padded_radius) / cell_size),
        )
        search_cells = search_cells.withColumn(axis, F.explode(cell_range))
    binned_targets = targets.withColumns(
        {axis: F.floor(value / cell_size) for axis, value in cartesian_axes().items()}
    )
    return join_lookup(
        binned_targets, search_cells.select(*AXES).distinct(), AXES, "left_semi"
    ).drop(*AXES)


def _search_curve_segments(
    indexed_points: DataFrame, radius_m: float, k: int
) -> DataFrame:
    """Return each query's in-segment neighbors (``found``), their bounding ``radius_m`` and the segment bounds."""
    # The hash acts as a salt, so many rows at the same point can spread across partitions.
    sort_keys = [F.col("curve"), F.xxhash64("query_id", "id")]
    segments = indexed_points.repartitionByRange(
        get_shuffle_partitions(indexed_points.sparkSession), *sort_keys
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_segment(batch, radius_m, k) for batch in batches)

    dtypes = dict(indexed_points.dtypes)
    schema = f"""query_id {dtypes["query_id"]}, lat double, lon double, radius_m double,
        found array<struct<id: {dtypes["id"]}, distance: double, rank: int>>, first_curve long, last_curve long"""
    return segments.sortWithinPartitions(*sort_keys).mapInArrow(search_batches, schema)


def _with_is_final(local_results: DataFrame) -> DataFrame:
    """Add ``is_final``, which is true when the search circle's bounding box lies within the segment.

    Every point in a box has a Z-order value between those of its south-west and north-east corners.
    """
    lat, lon = F.col("lat"), F.col("lon")
    lat_delta = F.degrees((F.col("radius_m") + DISTANCE_TOLERANCE_M) / EARTH_RADIUS_M)
    lon_delta = lat_delta / F.cos(F.radians(F.abs(lat) + lat_delta))
    with_corners = with_z_order(
        with_z_order(local_results, lat - lat_delta, lon - lon_delta, "low"),
        lat + lat_delta,
        lon + lon_delta,
        "high",
    )
    is_within_segment = F.expr("first_curve < low AND high < last_curve")
    is_final = (
        is_valid_coordinate(F.abs(lat) + lat_delta, F.abs(lon) + lon_delta)
        & is_within_segment
    )
    return with_corners.select(
        "query_id", lat, lon, "radius_m", "found", is_final.alias("is_final")
    )


def _search_segment(segment: pa.RecordBatch, radius_m: float, k: int) -> pa.RecordBatch:
    queries = segment.filter(segment["query_id"].is_valid())
    targets = _limit_targets_per_site(segment.filter(segment["id"].is_valid()), k)
    pairs = _ranked_pairs(queries, targets, radius_m, k)
    query_idx = pairs["query"].to_numpy()
    is_kth = pairs["rank"].to_numpy() == k
    radii = np.full(len(queries), float(radius_m))
    radii[query_idx[is_kth]] = np.minimum(
        pairs["rounded"].to_numpy()[is_kth] + DISTANCE_TOLERANCE_M, radius_m
    )
    list_offsets = query_idx.searchsorted(np.arange(len(queries) + 1))
    return pa.record_batch(
        {
            **{name: queries[name] for name in ("query_id", "lat", "lon")},
            "radius_m": radii,
            "found": pa.ListArray.from_arrays(
                list_offsets, pairs.select(["id", "distance", "rank"]).to_struct_array()
            ),
            "first_curve": pa.repeat(segment["curve"][0], len(queries)),
            "last_curve": pa.repeat(segment["curve"][-1], len(queries)),
        }
    )


def _ranked_pairs(
    queries: pa.RecordBatch, targets: pa.RecordBatch, radius_m: float, k: int
) -> pa.RecordBatch:
    """Return one row per query-neighbor pair, ordered by ``query`` (the query's index) and ``rank``."""
    (lat, lon), (target_lat, target_lon) = _coordinates(queries), _coordinates(targets)
    query_idx, target_idx = _nearest_pair_indices(
        unit_vectors(lat, lon), unit_vectors(target_lat, target_lon), k
    )
    distance_m = haversine_array(
        lat[query_idx], lon[query_idx], target_lat[target_idx], target_lon[target_idx]
    )
    sort_keys = {
        "query": query_idx,
        "rounded": distance_m.round(6),
        "id": targets["id"].take(target_idx),
    }
    pairs = _sort_batch(
        pa.record_batch({**sort_keys, "distance": distance_m}).filter(
            sort_keys["rounded"] <= radius_m
        ),
        *sort_keys,
    )
    query_idx = pairs["query"].to_numpy()
    rank = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) + 1
    return pairs.append_column("rank", pa.array(rank, pa.int32())).filter(rank <= k)


def _limit_targets_per_site(targets: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the ``k`` targets with the smallest ids at each point; the rest cannot appear in any result."""
    sorted_targets = _sort_batch(targets, "lat", "lon", "id")
    lat, lon = _coordinates(sorted_targets)
    keep_mask = np.ones(len(sorted_targets), bool)
    keep_mask[k:] = (lat[k:] != lat[:-k]) | (lon[k:] != lon[:-k])
    return sorted_targets.filter(keep_mask)


def _nearest_pair_indices(
    query_vectors: np.ndarray, target_vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return indices pairing each query unit vector with its ``k`` nearest target vectors and any near-ties."""
    pairs = [np.empty((2, 0), np.int64)]
    kth = min(k, target_vectors.shape[1]) - 1
    if kth < 0:
        return pairs[0]
    tolerance = DISTANCE_TOLERANCE_M / EARTH_RADIUS_M
    for start in range(0, query_vectors.shape[1], _QUERY_BATCH_SIZE):
        batch = query_vectors[:, start : start + _QUERY_BATCH_SIZE]
        box_min = batch.min(axis=1, keepdims=True)
        box_max = batch.max(axis=1, keepdims=True)
        box_distances = np.linalg.norm(
            target_vectors - target_vectors.clip(box_min, box_max), axis=0
        )
        search_radius = (
            np.partition(box_distances, kth)[kth]
            + np.linalg.norm(box_max - box_min)
            + tolerance
        )
        candidate_idx = np.flatnonzero(box_distances <= search_radius)

        # Half the squared distance, minus a per-query constant. Offsets from the box corner preserve precision.
        offsets = target_vectors[:, candidate_idx] - box_min
        reduced_distances = (offsets**2).sum(axis=0) / 2 - (batch - box_min).T @ offsets
        cutoff = (
            np.partition(reduced_distances, kth)[:, kth, None]
            + search_radius * tolerance
        )
        query_idx, target_idx = np.nonzero(reduced_distances <= cutoff)
        pairs.append([start + query_idx, candidate_idx[target_idx]])
    return np.hstack(pairs)


def _coordinates(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["lat"].to_numpy(), batch["lon"].to_numpy()


def _sort_batch(batch: pa.RecordBatch, *order_by: str) -> pa.RecordBatch:
    return batch.sort_by([(name, "ascending") for name in order_by])
