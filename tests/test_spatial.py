"""Test spatial joins and clustering against brute force, covering duplicates, dense clusters and the antimeridian."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shutterwatch.operators import clustering, proximity
from shutterwatch.operators.density import count_neighbors, snap_points
from shutterwatch.operators.flatten import place_points
from shutterwatch.operators.nearest import find_nearest_neighbors
from shutterwatch.plans import geography
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table
from tests.support import (
    haversine_distances,
    collect_as_dict,
    records,
    smoothed_target_mean,
)

POINT_SCHEMA = "id string, lat double, lon double"

# Latitude, longitude, spread in degrees and number of points.
POINT_CLUSTERS = [
    (40.0, -74.0, 0.0, 3000),
    (40.001, -74.0, 0.0002, 2500),
    (40.0, -74.0, 0.004, 5000),
    (0.0, 0.0, 0.003, 400),
    (-20.0, 180.0, 0.003, 400),
    (84.9, 10.0, 0.02, 400),
    (0.0, 0.0, 80.0, 400),
    (10.1, 10.1, 1e-7, 400),
]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    lat, lon = np.vstack(
        [
            (lat, lon) + rng.uniform(-spread, spread, (n, 2))
            for lat, lon, spread, n in POINT_CLUSTERS
        ]
    ).T
    ids = [f"p{i}" for i in rng.permutation(len(lat))]
    return pd.DataFrame({"id": ids, "lat": lat, "lon": (lon + 180) % 360 - 180})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, session_settings):
    if request.param == "shuffled":
        session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def brute_force_nearest(points, lat, lon, radius_m, max_rows):
    candidates = points.assign(
        metres=haversine_distances(lat, lon, points.lat, points.lon).round(6)
    )
    return (
        candidates[candidates.metres <= radius_m]
        .sort_values(["metres", "id"])
        .id.tolist()[:max_rows]
    )


def brute_force_neighbors(points, *radii):
    lats = points.lat.to_numpy()
    lons = points.lon.to_numpy()
    counts_by_location = {}
    for location in set(zip(lats, lons)):
        distances_m = haversine_distances(*location, lats, lons).round(6)
        counts_by_location[location] = [
            int((distances_m <= radius).sum()) - 1 for radius in radii
        ]
    return {
        place_id: counts_by_location[lat, lon]
        for place_id, lat, lon in zip(points.id, lats, lons)
    }


def collect_ranked_ids(matches_df):
    ids_by_query = {}
    for row in sorted(records(matches_df), key=lambda row: row["rank"]):
        ids_by_query.setdefault(row["query_id"], []).append(row["id"])
        assert row["rank"] == len(ids_by_query[row["query_id"]])
    return ids_by_query


@pytest.mark.parametrize("stretch_rows", [7, 10_000])
def test_nearest_neighbors_match_brute_force(
    spark, points, either_join, session_settings, stretch_rows
):
    session_settings(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(stretch_rows)}
    )
    queries = points.sample(900, random_state=1).rename(columns={"id": "query_id"})
    queries["lat"] += np.tile([0, 0.0003, 0.01], 300)
    actual = collect_ranked_ids(
        find_nearest_neighbors(
            spark.createDataFrame(queries), spark.createDataFrame(points), 1000, 5
        )
    )
    for query_id, lat, lon in queries.itertuples(index=False):
        assert actual.get(query_id, []) == brute_force_nearest(
            points, lat, lon, 1000, 5
        )


def test_nearest_neighbors_match_brute_force_on_uniform_points(spark):
    rng = np.random.default_rng(9)
    queries, targets = (
        pd.DataFrame(
            {id_col: np.arange(n).astype(str), "lat": rng.uniform(69.99, 70.01, n)}
        )
        .assign(lon=rng.uniform(-0.03, 0.03, n))
        .round(4)
        for id_col, n in (("query_id", 1500), ("id", 4000))
    )
    actual = collect_ranked_ids(
        find_nearest_neighbors(
            spark.createDataFrame(queries), spark.createDataFrame(targets), 50, 5
        )
    )
    for query_id, lat, lon in queries.itertuples(index=False):
        assert actual.get(query_id, []) == brute_force_nearest(targets, lat, lon, 50, 5)


def test_find_within_radius_matches_brute_force(spark, points, either_join):
    search_params = [
        (radius, limit)
        for radius in (0.0, 120.0, 900.0, 5e6, 3e7)
        for limit in (None, 1, 17, 3100)
    ]
    queries = [
        (i, *query)
        for i, query in enumerate(
            (*cluster[:2], *params)
            for cluster in POINT_CLUSTERS[1:6]
            for params in search_params
        )
    ]
    schema = "query_id int, lat double, lon double, radius_m double, max_rows int"
    actual = collect_ranked_ids(
        proximity.find_within_radius(
            spark.createDataFrame(queries, schema), spark.createDataFrame(points)
        )
    )
    for query_id, *query in queries:
        assert actual.get(query_id, []) == brute_force_nearest(points, *query)


def test_find_overlapping_matches_brute_force(spark, points, either_join):
    extents = points.assign(reach=np.where(points.index % 500 == 0, 30.0, 0.0))
    bbox_expr = "named_struct('xmin', lon - reach, 'xmax', lon + reach, 'ymin', lat - reach, 'ymax', lat + reach) AS bbox"
    boxes = [
        (lon - r, lon + r, lat - r, lat + r)
        for lat, lon, *_ in POINT_CLUSTERS[1:6]
        for r in (0.0, 0.001, 50.0)
    ]
    queries = [
        (i, *query)
        for i, query in enumerate(
            (*box, limit) for box in boxes for limit in (None, 1, 40, 3100)
        )
    ]
    schema = (
        "query_id int, xmin double, xmax double, ymin double, ymax double, max_rows int"
    )
    places_df = spark.createDataFrame(extents).selectExpr("id", bbox_expr)
    actual = proximity.find_overlapping(
        spark.createDataFrame(queries, schema), places_df
    ).toPandas()
    for query_id, xmin, xmax, ymin, ymax, limit in queries:
        overlaps_x = (extents.lon + extents.reach >= xmin) & (
            extents.lon - extents.reach <= xmax
        )
        overlaps_y = (extents.lat + extents.reach >= ymin) & (
            extents.lat - extents.reach <= ymax
        )
        assert (
            sorted(actual.id[actual.query_id == query_id])
            == sorted(extents.id[overlaps_x & overlaps_y])[:limit]
        )


def test_neighbor_counts_match_brute_force(spark, points, either_join):
    expected = brute_force_neighbors(points, 0, 160, 200, 240)
    df = spark.createDataFrame(points)
    assert collect_as_dict(count_neighbors(df, 200.0), "id", "neighbors") == {
        key: counts[2] for key, counts in expected.items()
    }
    assert collect_as_dict(count_neighbors(df, 0.0), "id", "neighbors") == {
        key: counts[0] for key, counts in expected.items()
    }
    estimates = collect_as_dict(
        count_neighbors(snap_points(df, 40), 200.0), "id", "neighbors"
    )
    assert all(
        counts[1] <= estimates[key] <= counts[3] for key, counts in expected.items()
    )


def test_neighbor_counts_are_independent_of_candidate_partitioning(
    spark, points, monkeypatch
):
    monkeypatch.setattr("shutterwatch.operators.density._PART_BITS", 1)
    counts = collect_as_dict(
        count_neighbors(spark.createDataFrame(points), 200.0), "id", "neighbors"
    )
    assert counts == {
        key: n for key, (n,) in brute_force_neighbors(points, 200).items()
    }


def test_radius_boundary_is_inclusive(spark):
    lats = [
        float(np.degrees(offset_m / 6378137))
        for offset_m in (0, 200.0000004, -200.0000006)
    ]
    points_df = spark.createDataFrame(
        [(str(i), lat, 5.0) for i, lat in enumerate(lats)], POINT_SCHEMA
    )
    assert collect_as_dict(count_neighbors(points_df, 200.0), "id", "neighbors") == {
        "0": 1,
        "1": 1,
        "2": 0,
    }
    query_df = points_df.where("id = '0'").withColumnRenamed("id", "query_id")
    assert collect_ranked_ids(find_nearest_neighbors(query_df, points_df, 200, 5)) == {
        "0": ["0", "1"]
    }


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approx_density_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points_pdf = place_points(
        read_table(spark, data_dir, "places"), on_map_only=True
    ).toPandas()
    bounds = brute_force_neighbors(points_pdf, 160, 240)
    estimates = collect_as_dict(
        geography.approx_place_density(spark, data_dir), "id", "neighbors"
    )
    assert estimates.keys() == bounds.keys()
    assert all(low <= estimates[key] <= high for key, (low, high) in bounds.items())
    assert (
        points_pdf.assign(n=points_pdf.id.map(estimates))
        .groupby(["lat", "lon"])
        .n.nunique()
        .max()
        == 1
    )


def assert_good_clustering(assignments, k):
    coords = assignments[["lat", "lon"]].to_numpy()
    k = min(k, len(np.unique(coords, axis=0)))
    assert assignments.cluster.between(0, k - 1).all()
    assert assignments.cluster.nunique() >= 0.9 * k
    assert assignments.groupby(["lat", "lon"]).cluster.nunique().max() == 1
    centroids = assignments.groupby("cluster")[["lat", "lon"]].mean()
    cost = ((coords - centroids.loc[assignments.cluster].to_numpy()) ** 2).sum()
    reassigned_cost = (
        ((coords[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1).sum()
    )
    assert reassigned_cost >= 0.99 * cost - 1e-20
    return cost


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "awkward_dir"])
def test_geo_clusters_converge_and_are_deterministic(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)
    assignments = geography.geo_clusters(spark, data_dir, out_dir=out_dir).toPandas()
    centers = (
        Store(spark, out_dir)
        .table("cluster_centers")
        .read()
        .toPandas()
        .sort_values("cluster")
    )
    coords = assignments[["lat", "lon"]].to_numpy()
    squared_distances = (
        (coords[:, None] - centers[["center_lat", "center_lon"]].to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments.cluster).all()
    assert (
        assert_good_clustering(assignments, 50)
        >= 0.99 * squared_distances.min(axis=1).sum()
    )
    assert collect_as_dict(
        geography.geo_clusters(spark, data_dir), "id", "center_lat"
    ) == dict(zip(assignments.id, assignments.center_lat))


def test_fewer_distinct_locations_than_clusters(spark):
    points_df = spark.createDataFrame(
        [("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", 2.0, 0.1)], POINT_SCHEMA
    )
    assigned_df = clustering.assign_clusters(
        points_df, clustering.fit_centers(points_df)
    )
    assert collect_as_dict(assigned_df, "id", "cluster", "center_lon") == {
        "a": (0, 1.0),
        "b": (0, 1.0),
        "c": (1, 0.1),
    }


def test_clustering_converges_for_groups_spanning_many_tiles(spark, points):
    city_expr = F.when(F.col("lat").between(39, 41), "big").otherwise("rest")
    points_df = spark.createDataFrame(points).withColumn("city", city_expr)
    assignments = clustering.cluster_groups(
        points_df, "city", k=8, tile_sites=500
    ).toPandas()
    assert sorted(assignments.id) == sorted(points.id)
    for _, city_pdf in assignments.groupby("city"):
        assert_good_clustering(city_pdf, 8)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_city_cluster_closure_rates(spark, request, folder):
    rates_pdf = geography.city_cluster_closure_rates(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert rates_pdf.id.is_unique
    for _, city_pdf in rates_pdf.groupby("city"):
        assert_good_clustering(city_pdf, 50)
        for _, cluster_pdf in city_pdf.groupby("cluster"):
            assert cluster_pdf.closure_rate.to_numpy() == pytest.approx(
                cluster_pdf.y.mean()
            )
            assert cluster_pdf.encoded.to_numpy() == pytest.approx(
                smoothed_target_mean(cluster_pdf.y, city_pdf.y)
            )
