"""Geospatial jobs: neighbour density and geographic clustering of places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shutterwatch.operators.assembly import join_trusted_labels
from shutterwatch.operators.clustering import (
    NUM_CLUSTERS,
    assign_clusters,
    cluster_groups,
    fit_centers,
)
from shutterwatch.operators.density import count_neighbors, snap_points
from shutterwatch.operators.encoders import class_counts, smoothed_rate
from shutterwatch.operators.flatten import place_points
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.splits import SEED
from shutterwatch.session import materialize
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table

DENSITY_RADIUS_M = 200.0
DENSITY_TOLERANCE_M = 40.0


def place_density(
    spark: SparkSession, data_dir: str, *, radius_m: float = DENSITY_RADIUS_M
) -> DataFrame:
    """Count the other places within ``radius_m`` of each place."""
    return count_neighbors(
        place_points(read_table(spark, data_dir, "places"), on_map_only=True), radius_m
    )


def approx_place_density(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = DENSITY_RADIUS_M,
    tolerance_m: float = DENSITY_TOLERANCE_M,
) -> DataFrame:
    """Approximate each place's neighbour count from snapped coordinates, so cost does not grow with density."""
    points = place_points(read_table(spark, data_dir, "places"), on_map_only=True)
    return count_neighbors(snap_points(points, tolerance_m), radius_m)


def density_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure rates by city and neighbour count, bucketed into power-of-two bands."""
    labeled = join_trusted_labels(
        place_density(spark, data_dir), read_table(spark, data_dir, "place_labels")
    )
    band = F.expr("IF(neighbors = 0, 0L, shiftleft(1L, length(bin(neighbors)) - 1))")
    counts = class_counts(labeled.withColumn("band", band), "city", "band")
    return counts.withColumn("closure_rate", F.expr("n_closed / n_rows"))


def geo_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    k: int = NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Assign all places to geographic clusters with k-means and store the cluster centres."""
    points = place_points(read_table(spark, data_dir, "places"))
    return assign_clusters(
        points,
        Store(spark, out_dir)
        .table("cluster_centers")
        .write(fit_centers(points, k, seed)),
    )


def city_cluster_closure_rates(
    spark: SparkSession, data_dir: str, *, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster each city's labelled places and add the cluster's raw and smoothed closure rates to each place."""
    points = place_points(read_table(spark, data_dir, "places"))
    labeled = join_trusted_labels(points, read_table(spark, data_dir, "place_labels"))
    labeled = materialize(labeled.select("id", "city", "y", "lat", "lon"))
    clustered = materialize(
        cluster_groups(labeled, "city", k, seed).select(*labeled.columns, "cluster")
    )

    n_rows = F.col("n_rows")
    n_closed = F.col("n_closed")
    city_window = Window.partitionBy("city")
    city_rate = F.sum(n_closed).over(city_window) / F.sum(n_rows).over(city_window)
    rates = class_counts(clustered, "city", "cluster").withColumns(
        {
            "closure_rate": n_closed / n_rows,
            "encoded": smoothed_rate(n_rows, n_closed, city_rate),
        }
    )
    return join_lookup(clustered, rates, ["city", "cluster"]).select(
        *clustered.columns, "closure_rate", "encoded"
    )
