"""Extract features from place snapshots and compute the changes between two snapshots.

A snapshot comes as semi-structured JSON columns (an export) or as nested columns (a map release).
Both are mapped to the same 21 features, which :func:`change_columns` then compares.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from shutterwatch.functions.json_cells import JsonColumn, parse_json_columns
from shutterwatch.functions.lists import item_count
from shutterwatch.functions.numbers import finite_or_null, to_indicator
from shutterwatch.functions.text import normalize, postcode_prefix, strip
from shutterwatch.operators.flatten import ADDRESS_FIELDS, CONTACT_KINDS, first_address

JSON_COLUMNS = (
    "sources",
    "names",
    "categories",
    "websites",
    "socials",
    "emails",
    "phones",
    "brand",
    "addresses",
)
BASE_JSON_COLUMNS = tuple(f"base_{name}" for name in JSON_COLUMNS)

_CONTACTS = ("website", "social", "email", "phone")
_MEASURES = (
    "confidence",
    "source_count",
    "name_len",
    "alternate_category_count",
    *(f"{contact}_count" for contact in _CONTACTS),
    "address_freeform_len",
)
_LOSS_FIELDS = (*_CONTACTS, "brand", "street")
_GAIN_FIELDS = (*_CONTACTS, "brand")
_COMPARED_TEXT_COLUMNS = {
    "name": "name_primary",
    "category": "category_primary",
    "country": "country",
    "locality": "locality",
}

CHANGE_COLUMNS = (
    *(f"{measure}_delta" for measure in _MEASURES),
    *(f"lost_{field}" for field in _LOSS_FIELDS),
    *(f"gained_{field}" for field in _GAIN_FIELDS),
    *(f"{field}_changed" for field in _COMPARED_TEXT_COLUMNS),
)

_DECIMAL_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def conform_export(export: DataFrame) -> DataFrame:
    """Conform an export to a fixed schema: serialize nested columns to JSON, cast numbers, add missing columns as null."""
    column_types = {field.name: field.dataType for field in export.schema}

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in column_types else F.lit(None)

    def to_json_string(name: str) -> Column:
        if isinstance(column_types.get(name), (ArrayType, MapType, StructType)):
            return F.to_json(name, {"ignoreNullFields": "false"})
        return col_or_null(name).cast("string")

    def to_double(name: str) -> Column:
        is_string = name in column_types and column_types[name].typeName() == "string"
        return (
            F.regexp_extract(strip(name), _DECIMAL_NUMBER, 0)
            if is_string
            else col_or_null(name)
        ).try_cast("double")

    label = to_double("label")
    integer_label = F.when(label == F.rint(label), label).try_cast("bigint")
    return export.select(
        col_or_null("pair_id").cast("bigint").alias("pair_id"),
        *[col_or_null(name).cast("string").alias(name) for name in ("id", "base_id")],
        F.coalesce(
            col_or_null("label").cast("string").try_cast("bigint"), integer_label
        ).alias("label"),
        *[to_double(name).alias(name) for name in ("confidence", "base_confidence")],
        *[
            to_json_string(name).alias(name)
            for name in (*JSON_COLUMNS, *BASE_JSON_COLUMNS)
        ],
    )


def snapshot_features(
    pairs: DataFrame,
    include_base: bool = True,
    include_changes: bool = True,
    postcode_length: int = 3,
) -> DataFrame:
    """Return the ids, label and current features of each snapshot pair.

    ``include_base`` adds the ``*_base`` features. ``include_changes`` adds the 24 change columns,
    but only if ``include_base`` is also set.
    """
    features = _json_features("", postcode_length)
    if include_base:
        features |= {
            f"{name}_base": column
            for name, column in _json_features("base_", postcode_length).items()
        }
    parsed = parse_json_columns(
        pairs, (*JSON_COLUMNS, *BASE_JSON_COLUMNS) if include_base else JSON_COLUMNS
    )
    features_df = parsed.select(
        "pair_id", "id", "base_id", "label", *_alias_columns(features)
    )
    if include_base and include_changes:
        features_df = features_df.select("*", *change_columns())
    return features_df.fillna(
        0.0, [name for name in features if name.startswith("confidence")]
    )


def release_features(places: DataFrame, suffix: str = "") -> DataFrame:
    """Return ``id``, ``release`` and the features of raw places, appending ``suffix`` to all names except ``id``."""
    features = _features(
        confidence=F.col("confidence"),
        texts={
            "name": F.col("names.primary"),
            "category": F.col("categories.primary"),
            **{field: first_address(field) for field in ADDRESS_FIELDS},
        },
        counts={
            "source": item_count("sources.dataset"),
            "alternate_category": item_count("categories.alternate"),
            **{contact: item_count(f"{contact}s") for contact in _CONTACTS},
        },
        has_brand=F.isnotnull("brand"),
    )
    return places.select(
        "id", *_alias_columns({"release": F.col("release"), **features}, suffix)
    )


def change_columns() -> list[Column]:
    """Build the 24 columns that compare the current features with the ``*_base`` features.

    ``confidence_delta`` is 0 if either confidence is missing.
    """

    def flag_changed_to(field: str, value: int) -> Column:
        return to_indicator(
            (F.col(f"has_{field}") == value) & (F.col(f"has_{field}_base") != value)
        )

    changes = {
        f"{measure}_delta": F.col(measure) - F.col(f"{measure}_base")
        for measure in _MEASURES
    }
    changes["confidence_delta"] = F.coalesce(
        finite_or_null(changes["confidence_delta"]), F.lit(0.0)
    )
    changes |= {f"lost_{field}": flag_changed_to(field, 0) for field in _LOSS_FIELDS}
    changes |= {f"gained_{field}": flag_changed_to(field, 1) for field in _GAIN_FIELDS}
    changes |= {
        f"{field}_changed": to_indicator(F.col(name) != F.col(f"{name}_base"))
        for field, name in _COMPARED_TEXT_COLUMNS.items()
    }
    return _alias_columns(changes)


def profile_json_shapes(pairs: DataFrame) -> DataFrame:
    """Return the cell count and lowest ``pair_id`` for each JSON column and shape."""
    column_names = (*JSON_COLUMNS, *BASE_JSON_COLUMNS)
    shapes = parse_json_columns(pairs, column_names).select(
        "pair_id", *[JsonColumn(name).shape().alias(name) for name in column_names]
    )
    unpivoted = shapes.unpivot("pair_id", list(column_names), "column_name", "shape")
    return unpivoted.groupBy("column_name", "shape").agg(
        F.count("*").alias("n_cells"), F.min("pair_id").alias("first_pair_id")
    )


def display_fields(pairs: DataFrame) -> DataFrame:
    """Extract the name, brand and first contact of each kind from the current snapshots, for display."""
    return parse_json_columns(pairs, JSON_COLUMNS).select(
        "pair_id",
        JsonColumn("names").display_name("$.primary").alias("name"),
        JsonColumn("brand").display_name("$.names.primary").alias("brand_name"),
        *[JsonColumn(f"{kind}s").first_contact().alias(kind) for kind in CONTACT_KINDS],
    )


def _json_features(prefix: str, postcode_length: int) -> dict[str, Column]:
    json_columns = {name: JsonColumn(prefix + name) for name in JSON_COLUMNS}
    return _features(
        confidence=F.col(f"{prefix}confidence"),
        texts={
            "name": json_columns["names"].text("$.primary"),
            "category": json_columns["categories"].text("$.primary"),
            **{
                field: json_columns["addresses"].text(f"$[0].{field}")
                for field in ADDRESS_FIELDS
            },
        },
        counts={
            "source": json_columns["sources"].size(),
            "alternate_category": json_columns["categories"].item_count("$.alternate"),
            **{contact: json_columns[f"{contact}s"].size() for contact in _CONTACTS},
        },
        has_brand=json_columns["brand"].key_count() > 0,
        postcode_length=postcode_length,
    )


def _features(
    confidence: Column,
    texts: Mapping[str, Column],
    counts: Mapping[str, Column],
    has_brand: Column,
    postcode_length: int = 3,
) -> dict[str, Column]:
    name = normalize(texts["name"])
    street = normalize(texts["freeform"])
    return {
        "confidence": finite_or_null(confidence),
        "source_count": counts["source"],
        "name_primary": name,
        "name_len": F.length(name),
        "category_primary": normalize(texts["category"]),
        "alternate_category_count": counts["alternate_category"],
        **{f"{contact}_count": counts[contact] for contact in _CONTACTS},
        **{
            f"has_{contact}": to_indicator(counts[contact] > 0) for contact in _CONTACTS
        },
        "has_brand": to_indicator(has_brand),
        **{
            field: normalize(texts[field])
            for field in ("country", "region", "locality")
        },
        "postcode_prefix": postcode_prefix(texts["postcode"], postcode_length),
        "address_freeform_len": F.length(street),
        "has_street": to_indicator(F.length(street) > 0),
    }


def _alias_columns(columns: Mapping[str, Column], suffix: str = "") -> list[Column]:
    return [column.alias(name + suffix) for name, column in columns.items()]
