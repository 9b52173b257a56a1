"""Geospatial helpers for points, bounding boxes and spherical distances."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import clamp

EARTH_RADIUS_M = 6378137.0
MAX_LATITUDE = 85.0

# WKB point layout: one byte for the byte order, four for the type, then x and y as IEEE 754 doubles.
_LITTLE_ENDIAN_POINT = "X'0101000000'"
_BIG_ENDIAN_POINT = "X'0000000001'"
_POINT_BYTES = 21


class BoundingBox(NamedTuple):
    """A bounding box in degrees. Bounds are numbers or columns; x is longitude."""

    xmin: Column | float
    xmax: Column | float
    ymin: Column | float
    ymax: Column | float

    @classmethod
    def of(cls, prefix: str = "") -> BoundingBox:
        """Build a box from the columns ``<prefix>xmin`` etc.; ``BoundingBox.of("bbox.")`` reads a struct."""
        return cls(*(F.col(prefix + field) for field in cls._fields))

    def is_known(self) -> Column:
        """Check that no bound is null or NaN (which Spark sorts above infinity)."""
        has_xmin, has_xmax, has_ymin, has_ymax = (
            F.lit(bound) <= math.inf for bound in self
        )
        return has_xmin & has_xmax & has_ymin & has_ymax

    def overlaps(self, other: BoundingBox) -> Column:
        """Check whether two boxes intersect or touch. Assumes that no bound is null or NaN."""
        overlaps_x = (self.xmax >= other.xmin) & (self.xmin <= other.xmax)
        return overlaps_x & (self.ymax >= other.ymin) & (self.ymin <= other.ymax)


def bounding_box_around(lat: Column, lon: Column, radius_m: Column) -> BoundingBox:
    """Return the box extending ``radius_m`` north, south, east and west of a point, without wraparound."""
    lat_delta = radius_m / EARTH_RADIUS_M * 180 / math.pi
    lon_delta = lat_delta / F.cos(F.radians(lat))
    return BoundingBox(
        lon - lon_delta, lon + lon_delta, lat - lat_delta, lat + lat_delta
    )


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that the longitude is in range and the absolute latitude is at most :data:`MAX_LATITUDE`."""
    return lat.between(-MAX_LATITUDE, MAX_LATITUDE) & lon.between(-180.0, 180.0)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in metres."""
    sin_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = sin_dlat * sin_dlat + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * (sin_dlon * sin_dlon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def haversine_array(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Compute :func:`haversine_m` on NumPy arrays, for use inside a task."""
    sin_dlat = np.sin(np.radians(lat2 - lat1) / 2)
    sin_dlon = np.sin(np.radians(lon2 - lon1) / 2)
    haversine = sin_dlat * sin_dlat + np.cos(np.radians(lat1)) * np.cos(
        np.radians(lat2)
    ) * (sin_dlon * sin_dlon)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def round_distance(distance_m: Column) -> Column:
    """Round to the nearest micrometre so that floating-point error does not affect ties or thresholds."""
    return F.rint(distance_m * 1e6) / 1e6


def to_cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding special cases at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return (
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    )


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return Earth-centred unit vectors, one per column. Their dot products are the cosines of central angles."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def arc_to_chord(arc_m: Column) -> Column:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_M
        * F.sin(F.least(arc_m / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2)))
    )


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )


def with_z_order(df: DataFrame, lat: Column, lon: Column, output_col: str) -> DataFrame:
    """Add each point's Z-order (Morton) code, which approximately preserves spatial locality."""
    scale = (1 << 31) - 1
    df = df.withColumns(
        {
            "_across": (clamp((lon + 180) / 360, 0.0, 1.0) * scale).cast("long"),
            "_up": (clamp((lat + 180) / 360, 0.0, 1.0) * scale).cast("long"),
        }
    )
    for shift in (16, 8, 4, 2, 1):
        mask = ((1 << 64) - 1) // ((1 << shift) + 1)
        df = df.withColumns(
            {
                axis: F.expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}")
                for axis in ("_across", "_up")
            }
        )
    return df.withColumn(output_col, F.expr("_across | shiftleft(_up, 1)")).drop(
        "_across", "_up"
    )


def with_point_coordinates(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from the WKB in ``geometry``; both are null unless it is a finite point.

    The bytes are decoded inside a single-row generator. A plain projection would be inlined into
    every filter on the coordinates and re-evaluated there.
    """
    bits = F.expr(
        f"inline(array(named_struct('_x_bits', {_read_bits_sql(6)}, '_y_bits', {_read_bits_sql(14)})))"
    )
    is_finite_sql = (
        f"{_exponent_sql('_x_bits')} < 2047 AND {_exponent_sql('_y_bits')} < 2047"
    )
    coordinate_cols = {
        "lon": F.expr(f"IF({is_finite_sql}, {_bits_to_double_sql('_x_bits')}, NULL)"),
        "lat": F.expr(f"IF({is_finite_sql}, {_bits_to_double_sql('_y_bits')}, NULL)"),
    }
    return df.select("*", bits).withColumns(coordinate_cols).drop("_x_bits", "_y_bits")


def _read_bits_sql(start: int) -> str:
    reversed_bytes = ", ".join(
        f"substring(geometry, {start + index}, 1)" for index in reversed(range(8))
    )
    big_endian_bytes = f"""CASE substring(geometry, 1, 5)
        WHEN {_LITTLE_ENDIAN_POINT} THEN concat({reversed_bytes})
        WHEN {_BIG_ENDIAN_POINT} THEN substring(geometry, {start}, 8) END"""
    return f"IF(length(geometry) >= {_POINT_BYTES}, bigint(conv(hex({big_endian_bytes}), 16, -10)), NULL)"


def _exponent_sql(bits: str) -> str:
    return f"(shiftright({bits}, 52) & 2047)"


def _bits_to_double_sql(bits: str) -> str:
    significand = (
        f"(({bits} & {(1 << 52) - 1}) + IF({_exponent_sql(bits)} > 0, {1 << 52}, 0))"
    )
    return f"IF({bits} < 0, -1D, 1D) * {significand} * pow(2D, greatest({_exponent_sql(bits)}, 1) - 1075)"
