"""Filter places by a bounding box, a square around a point, or a table of city bounding boxes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.geo import (
    MAX_LATITUDE,
    BoundingBox,
    bounding_box_around,
    with_point_coordinates,
)
from shutterwatch.functions.numbers import clamp

# Predefined bounding boxes for queries without a cities table.
SAN_FRANCISCO = BoundingBox(xmin=-122.52, xmax=-122.35, ymin=37.70, ymax=37.82)
NEW_YORK = BoundingBox(xmin=-74.26, xmax=-73.70, ymin=40.49, ymax=40.92)

DEFAULT_RADIUS_M = 500.0
DEFAULT_MAX_ROWS = 1000

SHORT_FIELDS = ("id", "names", "categories", "confidence", "lon", "lat")

# Per-run limit for jobs that write one directory per city, since they collect the names to the driver.
MAX_CITIES = 20_000

# Cities are covered by at most this many boxes, pushed down as a literal filter so Parquet can skip row groups.
_MAX_COVERING_BOXES = 16
_REGION_DEGREES = 5
_GRID_LEVELS = list(range(10))


def places_in_box(
    places: DataFrame,
    box: BoundingBox,
    limit: int | None = None,
    all_fields: bool = True,
) -> DataFrame:
    """Return raw places whose ``bbox`` overlaps ``box``, adding ``lon`` and ``lat``; ``limit`` keeps the lowest ids."""
    bbox = BoundingBox.of("bbox.")
    matches = with_point_coordinates(
        places.filter(bbox.is_known() & bbox.overlaps(box) & _scan_filter([box]))
    )
    matches = matches if all_fields else matches.select(*SHORT_FIELDS)
    return matches.orderBy("id").limit(limit) if limit else matches


def find_places_near(
    places: DataFrame,
    lat: float,
    lon: float,
    radius_m: float = DEFAULT_RADIUS_M,
    limit: int | None = DEFAULT_MAX_ROWS,
    all_fields: bool = True,
) -> DataFrame:
    """Return raw places in the square extending ``radius_m`` from a point, including corners outside the radius."""
    if not (abs(lat) <= MAX_LATITUDE and abs(lon) <= 180 and radius_m >= 0):
        raise ValueError(
            f"Cannot search {radius_m} m around latitude {lat}, longitude {lon}"
        )
    search_box = bounding_box_around(
        F.lit(float(lat)), F.lit(float(lon)), F.lit(float(radius_m))
    )
    return places_in_box(places, search_box, limit, all_fields)


def select_cities(boxes: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Return the boxes for ``cities``, or all boxes if ``None``. Raise ``ValueError`` if a city has no box."""
    if cities is None:
        return boxes
    selected_boxes = boxes.filter(F.col("city").isin(list(cities)))
    unknown_cities = set(cities) - set(collect_city_names(selected_boxes))
    if unknown_cities:
        raise ValueError(f"No box is known for: {', '.join(sorted(unknown_cities))}")
    return selected_boxes


def collect_city_names(boxes: DataFrame) -> list[str]:
    """Collect sorted city names for jobs with per-city directories. Raise ``ValueError`` above :data:`MAX_CITIES`."""
    rows = boxes.select("city").take(MAX_CITIES + 1)
    if len(rows) > MAX_CITIES:
        raise ValueError(
            f"More than {MAX_CITIES} cities; name some of them for each run"
        )
    return sorted(row.city for row in rows)


def join_places_to_cities(places: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per city and place whose ``bbox`` overlaps the city's box, boundaries included.

    The spatial join uses grids with cell sizes of 1, 2, 4, ..., 512 degrees. Each place is indexed once, by its
    south-west corner, in the finest grid whose cells are wider than its box. Each city is exploded to every cell,
    at every level, that could contain such a corner. Spark broadcasts the cities when they are few, as is typical.
    """
    bbox = BoundingBox.of("bbox.")
    city_box = BoundingBox.of("_box.")
    boxes = boxes.filter(BoundingBox.of().is_known())
    candidates = places.filter(bbox.is_known() & _scan_filter(_covering_boxes(boxes)))

    west, east, south, north = map(_degree_index, bbox)
    extent = F.greatest(east - west, north - south)
    level = F.when(extent > 0, F.length(F.bin(extent))).otherwise(0)
    candidates = candidates.withColumns(
        {
            "_grid": level,
            "_column": _cell_index(west, level),
            "_row": _cell_index(south, level),
        }
    )

    west, east, south, north = map(_degree_index, city_box)
    cities = boxes.select(
        "city",
        F.struct(*BoundingBox._fields).alias("_box"),
        F.explode(F.lit(_GRID_LEVELS)).alias("_grid"),
    )
    level = F.col("_grid")
    max_extent = F.expr("shiftleft(1, _grid) - 1")
    for name, low, high in (("_column", west, east), ("_row", south, north)):
        cities = cities.withColumn(
            name,
            F.explode(
                F.sequence(
                    _cell_index(low - max_extent, level), _cell_index(high, level)
                )
            ),
        )
    pairs = candidates.join(cities, ["_grid", "_column", "_row"]).filter(
        bbox.overlaps(city_box)
    )
    return pairs.select("city", *places.columns)


def _covering_boxes(boxes: DataFrame) -> list[BoundingBox]:
    """Compute a few boxes covering ``boxes``: merge by region, then split at the largest longitude gaps."""
    region_keys = [
        F.floor(_degree_index(F.col(edge)) / _REGION_DEGREES)
        for edge in ("xmin", "ymin")
    ]
    envelopes = (
        boxes.groupBy(*region_keys)
        .agg(F.min("xmin"), F.max("xmax"), F.min("ymin"), F.max("ymax"))
        .collect()
    )
    sorted_boxes = sorted(BoundingBox(*row[len(region_keys) :]) for row in envelopes)
    indices_by_gap = sorted(
        range(1, len(sorted_boxes)),
        key=lambda i: sorted_boxes[i - 1].xmax - sorted_boxes[i].xmin,
    )
    split_indices = sorted(
        {0, *indices_by_gap[: _MAX_COVERING_BOXES - 1], len(sorted_boxes)}
    )
    groups = [
        BoundingBox(*zip(*sorted_boxes[start:end]))
        for start, end in pairwise(split_indices)
    ]
    return [
        BoundingBox(min(group.xmin), max(group.xmax), min(group.ymin), max(group.ymax))
        for group in groups
    ]


def _scan_filter(boxes: Sequence[BoundingBox]) -> Column:
    """Build a looser overlap filter on floats. The exact one casts ``bbox`` to double, preventing Parquet pushdown."""
    float_boxes = [
        BoundingBox(*(F.lit(edge).cast("float") for edge in box)) for box in boxes
    ]
    return reduce(
        or_,
        [BoundingBox.of("bbox.").overlaps(box) for box in float_boxes],
        F.lit(False),
    )


def _degree_index(edge: Column) -> Column:
    """Convert a box edge to a zero-based whole-degree index, clamping it to [-180, 180] first."""
    return (clamp(edge, -180.0, 180.0) + 180).cast("int")


def _cell_index(degree: Column, level: Column) -> Column:
    return F.call_function("shiftright", degree, level)
