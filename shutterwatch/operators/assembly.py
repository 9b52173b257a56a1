"""Join places, labels and website status to build the training and scoring tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.lists import item_count
from shutterwatch.functions.numbers import clamp, to_indicator

DECIDED_LABELS = ("open", "closed")
TRUSTED_STATUSES = ("direct_match", "search_match")

# Allowlist of model features. Provider and match fields, the map's own confidence and operating
# status would leak the label; names, coordinates and raw contact details identify the place.
FEATURE_COLUMNS = (
    "name_len",
    "category_primary",
    "category_alternates",
    "category_alt_count",
    "website_count",
    "has_website",
    "phone_count",
    "has_phone",
    "email_count",
    "has_email",
    "social_count",
    "has_social",
    "has_brand",
    "address_country",
    "address_region",
    "address_locality",
    "address_postcode",
    "has_address",
    "source_datasets",
    "source_count",
    "days_since_update",
    "url_alive",
    "contact_richness",
)


def is_trusted() -> Column:
    """Return whether a row is labelled open or closed and has a trusted match status."""
    return F.col("label").isin(*DECIDED_LABELS) & F.col("match_status").isin(
        *TRUSTED_STATUSES
    )


def with_target(labels_df: DataFrame) -> DataFrame:
    """Add ``y`` (1 for closed) and ``weight`` (1 for a direct ID match, 0.5 to 1 by score for a search match)."""
    score = clamp(F.coalesce(F.nanvl("match_score", F.lit(0.0)), F.lit(0.0)), 0.0, 1.0)
    weight = F.when(F.col("match_status") == "direct_match", 1.0).otherwise(
        0.5 + 0.5 * score
    )
    return labels_df.withColumns(
        {"y": to_indicator(F.col("label") == "closed"), "weight": weight}
    )


def select_trusted_labels(labels_df: DataFrame) -> DataFrame:
    """Return the first trusted label per place (``id``), ordered by city and label ID, with ``y`` and ``weight``."""
    first_label = F.min(
        F.struct("city", "label_id", "label", "match_status", "match_score")
    )
    deduped_df = (
        labels_df.filter(is_trusted())
        .groupBy(F.col("place_id").alias("id"))
        .agg(first_label.alias("first"))
    )
    return with_target(deduped_df.select("id", "first.*").drop("label_id"))


def join_trusted_labels(places_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Inner join places with their trusted labels on ``id``."""
    return places_df.join(select_trusted_labels(labels_df), "id")


def build_place_features(
    places_df: DataFrame, url_status_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``id``, the ``keep`` columns and the feature columns. ``url_alive`` is null for unchecked places."""
    liveness_df = url_status_df.select(
        F.col("place_id").alias("id"), F.col("alive").cast("double").alias("url_alive")
    )
    derived_cols = {
        "category_alternates": item_count("category_alternates"),
        "contact_richness": F.expr("has_website + has_phone + has_email + has_address"),
    }
    return (
        places_df.withColumns(derived_cols)
        .join(liveness_df, "id", "left")
        .select("id", *keep, *FEATURE_COLUMNS)
    )


def build_training_table(
    places_df: DataFrame, labels_df: DataFrame, url_status_df: DataFrame
) -> DataFrame:
    """Return the city, target, weight and features for each place with a trusted label."""
    return build_place_features(
        join_trusted_labels(places_df, labels_df),
        url_status_df,
        keep=("city", "y", "weight"),
    )


def build_scoring_table(
    places_df: DataFrame, labels_df: DataFrame, url_status_df: DataFrame
) -> DataFrame:
    """Return the city and features for each place with at least one null or undecided label."""
    undecided_df = labels_df.filter(
        F.isnull("label") | ~F.col("label").isin(*DECIDED_LABELS)
    )
    cities_df = undecided_df.groupBy(F.col("place_id").alias("id")).agg(
        F.min("city").alias("city")
    )
    return build_place_features(
        places_df.join(cities_df, "id"), url_status_df, keep=("city",)
    )
