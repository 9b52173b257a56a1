"""Jobs that fetch places from a map release, flatten them and look them up by area."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.geo import (
    BoundingBox,
    is_valid_coordinate,
    bounding_box_around,
    with_point_coordinates,
)
from shutterwatch.functions.numbers import is_finite
from shutterwatch.operators import boxes, proximity
from shutterwatch.operators.flatten import (
    DEFAULT_AS_OF,
    flatten_places,
    place_points,
    short_fields,
)
from shutterwatch.operators.history import union_releases, compute_turnover
from shutterwatch.operators.ranking import top_n_per_group
from shutterwatch.session import create_local_dataframe
from shutterwatch.sources.releases import list_releases, publish_releases, read_release
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import create_empty_table, read_table

RAW_BY_CITY = "raw_city_places"
PROCESSED_BY_CITY = "processed_city_places"


def fetch_city_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cities: Sequence[str] | None = None,
    release: str | None = None,
    release_store: str | None = None,
) -> DataFrame:
    """Extract each city's raw places from a map release (default: latest) and store them partitioned by city.

    Unless ``release_store`` points to an existing store, one is built from ``places`` and
    ``place_history``. Partitions for cities not fetched in this run are preserved.
    """
    store = Store(spark, out_dir)
    city_boxes = boxes.select_cities(read_table(spark, data_dir, "city_boxes"), cities)
    release_store = release_store or _publish_known_releases(store, data_dir)
    raw = with_point_coordinates(
        boxes.join_places_to_cities(
            read_release(spark, release_store, release), city_boxes
        )
    )
    stored_places = store.table(RAW_BY_CITY, "city").write(
        raw, parts=boxes.collect_city_names(city_boxes)
    )
    place_id, *attribute_cols = short_fields()
    return stored_places.select("city", place_id, "release", *attribute_cols)


def process_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Flatten every raw place into the 34 processed columns and store the table."""
    processed = flatten_places(read_table(spark, data_dir, "places"), as_of)
    return Store(spark, out_dir).table("processed_places").write(processed)


def process_city_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cities: Sequence[str] | None = None,
    limit: int | None = None,
    use_cache: bool = True,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Fetch and flatten each city's places, reusing cached partitions, and count them by operating status."""
    city_boxes = boxes.select_cities(read_table(spark, data_dir, "city_boxes"), cities)
    places = read_table(spark, data_dir, "places")
    _, processed = get_or_build_city_tables(
        Store(spark, out_dir), places, city_boxes, limit, use_cache, as_of
    )
    return processed.groupBy("city", "operating_status").agg(
        F.count("*").alias("n_places"),
        F.sum("has_website").alias("with_website"),
        F.sum("has_phone").alias("with_phone"),
        F.max("last_update").alias("newest_update"),
    )


def get_or_build_city_tables(
    store: Store,
    places: DataFrame,
    city_boxes: DataFrame,
    limit: int | None = None,
    use_cache: bool = True,
    as_of: str = DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Return the cities' raw and processed places, building missing partitions for all cities in one pass.

    A processed partition is rebuilt when its city is refetched or ``as_of`` changes. With ``limit``,
    the places with the lowest ids in each city are flattened without being stored, so a partial
    result cannot later be mistaken for a complete partition.
    """
    city_names = boxes.collect_city_names(city_boxes)

    def fetch_cities(missing_cities: Sequence[str]) -> DataFrame:
        return with_point_coordinates(
            boxes.join_places_to_cities(
                places, city_boxes.filter(F.col("city").isin(missing_cities))
            )
        )

    def process_cities(missing_cities: Sequence[str]) -> DataFrame:
        return flatten_places(
            raw.filter(F.col("city").isin(missing_cities)), as_of, keep=["city"]
        )

    raw_table = store.table(RAW_BY_CITY, "city")
    raw = raw_table.ensure_parts(city_names, fetch_cities, refresh=not use_cache)
    if limit:
        limited_places = top_n_per_group(raw, ["city"], ["id"], limit, "position").drop(
            "position"
        )
        return limited_places, flatten_places(limited_places, as_of, keep=["city"])
    processed_table = store.table(PROCESSED_BY_CITY, "city", regroup=False)
    source_versions = {
        city: f"{path.rpartition('/')[2]} as of {as_of}"
        for city, path in raw_table.parts().items()
    }
    return raw, processed_table.ensure_parts(
        city_names, process_cities, sources=source_versions
    )


def places_in_box(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Sequence[float] = boxes.SAN_FRANCISCO,
    limit: int | None = None,
    all_fields: bool = False,
    release: str | None = None,
    release_store: str | None = None,
) -> DataFrame:
    """Return the places in a bounding box (xmin, xmax, ymin, ymax), with summary fields or all raw fields.

    Reads the current places unless ``release`` or ``release_store`` is specified.
    """
    matches = boxes.places_in_box(
        _read_release_places(spark, data_dir, release, release_store),
        BoundingBox(*box),
        limit,
        all_fields,
    )
    if all_fields:
        return matches
    place_id, name, category, *remaining_cols = short_fields()
    return matches.select(
        place_id,
        name,
        category,
        F.col("categories.alternate").alias("alternates"),
        *remaining_cols,
    )


def places_near_points(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    release: str | None = None,
    release_store: str | None = None,
) -> DataFrame:
    """Find the places in each radius request's bounding box, keeping the lowest ids up to its limit.

    Reads the current places unless ``release`` or ``release_store`` is specified.
    """
    places = _select_listing_columns(
        _read_release_places(spark, data_dir, release, release_store)
    )
    matches = proximity.find_overlapping(
        _requested_squares(Store(spark, out_dir), data_dir), places
    )
    return with_point_coordinates(matches).select(
        F.col("query_id").alias("request_id"), *short_fields()
    )


def places_within_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    release: str | None = None,
    release_store: str | None = None,
) -> DataFrame:
    """Find the places within each request's radius by exact distance, keeping the nearest up to its limit.

    Reads the current places unless ``release`` or ``release_store`` is specified.
    """
    points = place_points(_read_release_places(spark, data_dir, release, release_store))
    matches = proximity.find_within_radius(
        _valid_requests(_radius_requests(spark, data_dir)), points
    )
    return matches.selectExpr(
        "query_id AS request_id",
        "id",
        "int(rank) AS nearness",
        "distance AS distance_m",
    )


def area_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    box: Sequence[float] | None = None,
    releases: Sequence[str] | None = None,
    release_store: str | None = None,
) -> DataFrame:
    """Count the total, added and removed places per area and map release.

    Areas are the bounding boxes of the radius requests, or a single ``box`` (xmin, xmax, ymin, ymax) as request 0.
    Only the specified ``releases`` are read (default: all). Matching places are written to ``area_places``.
    """
    store = Store(spark, out_dir)
    if box:
        schema = "query_id bigint, xmin double, xmax double, ymin double, ymax double"
        areas = create_local_dataframe(spark, [(0, *map(float, box))], schema)
    else:
        areas = _requested_squares(store, data_dir)
    release_store = release_store or _publish_known_releases(store, data_dir)
    selected_releases = sorted(set(releases or list_releases(spark, release_store)))
    snapshots = [
        read_release(spark, release_store, release) for release in selected_releases
    ]
    places = _select_listing_columns(
        reduce(DataFrame.unionByName, snapshots, create_empty_table(spark, "places")),
        "release",
    )
    matches = with_point_coordinates(
        proximity.find_overlapping(areas, places, limited=False)
    )
    request_id = F.col("query_id").alias("request_id")
    area_places = store.table("area_places").write(
        matches.select(request_id, "release", *short_fields())
    )
    return compute_turnover(
        areas.select(request_id), area_places, "request_id", selected_releases
    )


def _read_all_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_releases(
        read_table(spark, data_dir, "places"),
        read_table(spark, data_dir, "place_history"),
    )


def _publish_known_releases(store: Store, data_dir: str) -> str:
    publish_releases(_read_all_releases(store.spark, data_dir), store.path("releases"))
    return store.path("releases")


def _read_release_places(
    spark: SparkSession, data_dir: str, release: str | None, release_store: str | None
) -> DataFrame:
    """Read a release from ``release_store`` (default: latest), or else from the input tables (default: current places)."""
    if release_store:
        return read_release(spark, release_store, release)
    if release is None:
        return read_table(spark, data_dir, "places")
    places = _read_all_releases(spark, data_dir).filter(F.col("release") == release)
    if places.isEmpty():
        raise ValueError(f"No release {release} in {data_dir}")
    return places


def _select_listing_columns(places: DataFrame, *extra_cols: str) -> DataFrame:
    category = F.struct("categories.primary").alias("categories")
    return places.select(
        "id", *extra_cols, "names", category, "confidence", "geometry", "bbox"
    )


def _requested_squares(store: Store, data_dir: str) -> DataFrame:
    """Return valid radius requests with their bounding boxes, and report the invalid ones."""
    requests = _radius_requests(store.spark, data_dir)
    store.report(rejected_requests=requests.filter(F.isnotnull("problem")))
    return _valid_requests(requests).withColumns(
        bounding_box_around(F.col("lat"), F.col("lon"), F.col("radius_m"))._asdict()
    )


def _radius_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load radius requests, apply defaults and record validation errors in ``problem``. Null ``max_rows`` in the result means no limit."""
    max_rows = F.coalesce("max_rows", F.lit(boxes.DEFAULT_MAX_ROWS))
    normalized_cols = {
        "radius_m": F.coalesce("radius_m", F.lit(boxes.DEFAULT_RADIUS_M)),
        "max_rows": F.when(max_rows > 0, max_rows),
    }
    return (
        read_table(spark, data_dir, "radius_requests")
        .withColumns(normalized_cols)
        .withColumn("problem", _validation_error())
    )


def _validation_error() -> Column:
    has_valid_center = F.coalesce(
        is_valid_coordinate(F.col("lat"), F.col("lon")), F.lit(False)
    )
    has_valid_radius = is_finite("radius_m") & (F.col("radius_m") >= 0)
    return F.when(~has_valid_center, "centre missing or off the map").when(
        ~has_valid_radius, "radius negative or not finite"
    )


def _valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.isnull("problem")).withColumnRenamed(
        "request_id", "query_id"
    )
