"""Flatten raw, nested places into top-level columns. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.geo import is_valid_coordinate, with_point_coordinates
from shutterwatch.functions.lists import first_item, item_count
from shutterwatch.functions.numbers import to_indicator
from shutterwatch.functions.text import null_to_empty
from shutterwatch.functions.timestamps import days_until, parse_iso_time

# Measure staleness against a fixed timestamp instead of the current time, so runs are reproducible.
DEFAULT_AS_OF = "2026-02-01T00:00:00+00:00"

CONTACT_KINDS = ("website", "phone", "email", "social")
ADDRESS_FIELDS = ("freeform", "country", "region", "locality", "postcode")


def first_address(field: str) -> Column:
    """Return the given field of a raw place's first address."""
    return F.get(F.col(f"addresses.{field}"), 0)


def last_update() -> Column:
    """Return the latest parseable update time among a raw place's sources."""
    return F.array_max(F.transform("sources.update_time", parse_iso_time))


def short_fields() -> list[Column]:
    """Return a raw place's summary columns, preserving nulls. Requires ``lon`` and ``lat``."""
    descriptive_cols = [
        F.col("names.primary").alias("name"),
        F.col("categories.primary").alias("category"),
    ]
    return [
        F.col("id"),
        *descriptive_cols,
        F.col("confidence"),
        F.col("lon"),
        F.col("lat"),
    ]


def place_points(places: DataFrame, on_map_only: bool = False) -> DataFrame:
    """Return ``id``, ``lat`` and ``lon`` for raw places with finite point coordinates."""
    points = with_point_coordinates(places.select("id", "geometry")).select(
        "id", "lat", "lon"
    )
    return points.filter(
        is_valid_coordinate(F.col("lat"), F.col("lon"))
        if on_map_only
        else F.isnotnull("lat")
    )


def flatten_attributes(
    places: DataFrame, as_of: datetime | str = DEFAULT_AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``id``, the columns in ``keep``, and the 31 flattened non-geometry columns."""
    name = null_to_empty("names.primary")
    brand = null_to_empty("brand.names.primary")
    empty_array = F.array().cast("array<string>")
    datasets = F.sort_array(
        F.array_except("sources.dataset", F.array(F.lit(""), F.lit(None)))
    )

    columns = {
        "name": name,
        "name_len": F.length(name),
        "category_primary": null_to_empty("categories.primary"),
        "category_alternates": F.coalesce("categories.alternate", empty_array),
        "category_alt_count": item_count("categories.alternate"),
        "confidence": F.coalesce(F.nanvl("confidence", F.lit(0.0)), F.lit(0.0)),
    }
    for kind in CONTACT_KINDS:
        count = item_count(f"{kind}s")
        columns |= {
            kind: null_to_empty(first_item(f"{kind}s")),
            f"{kind}_count": count,
            f"has_{kind}": to_indicator(count > 0),
        }
    columns |= {"brand_name": brand, "has_brand": to_indicator(brand != "")}
    columns |= {
        f"address_{field}": null_to_empty(first_address(field))
        for field in ADDRESS_FIELDS
    }
    columns |= {
        "has_address": to_indicator(first_address("freeform") != ""),
        "source_datasets": F.coalesce(datasets, empty_array),
        "source_count": item_count("sources.dataset"),
        "last_update": last_update(),
        "days_since_update": F.coalesce(days_until("last_update", as_of), F.lit(-1)),
        "operating_status": F.coalesce("operating_status", F.lit("unknown")),
    }
    return places.select(
        "id", *keep, *[column.alias(col_name) for col_name, column in columns.items()]
    )


def flatten_places(
    places: DataFrame, as_of: datetime | str = DEFAULT_AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten raw places to the 34-column processed schema, plus the columns in ``keep``.

    Null text becomes the empty string and null arrays have a count of 0; nothing is trimmed or
    case-folded. ``days_since_update`` is -1 for a place without a parseable update time.
    """
    with_coordinates = (
        places if "lat" in places.columns else with_point_coordinates(places)
    )
    return flatten_attributes(with_coordinates, as_of, [*keep, "lat", "lon"])
