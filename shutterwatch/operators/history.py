"""Compare map releases to find changed, added and removed places."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.operators.flatten import CONTACT_KINDS
from shutterwatch.operators.snapshots import (
    CHANGE_COLUMNS,
    change_columns,
    release_features,
)

# Release names are listed on the driver, like their directories. A map publishes about 12 releases a year.
MAX_RELEASES = 10_000


def collect_release_names(df: DataFrame) -> list[str]:
    """Collect the distinct release names, oldest first."""
    rows = df.select("release").distinct().take(MAX_RELEASES + 1)
    if len(rows) > MAX_RELEASES:
        raise ValueError(
            f"More than {MAX_RELEASES} distinct releases; the release column looks corrupt"
        )
    return sorted(row.release for row in rows)


def union_releases(places: DataFrame, history: DataFrame) -> DataFrame:
    """Union current places with history, preferring the current row when both have the same id and release.

    Only history rows from releases also present in ``places`` go through the anti join.
    """
    is_shared_release = F.col("release").isin(collect_release_names(places))
    unmatched = history.filter(is_shared_release).join(
        places.select("id", "release"), ["id", "release"], "left_anti"
    )
    return places.unionByName(history.filter(~is_shared_release)).unionByName(unmatched)


def filter_latest_release(history: DataFrame) -> DataFrame:
    """Return the rows from the latest release."""
    return history.filter(F.col("release") == history.agg(F.max("release")).first()[0])


def filter_earliest_release(history: DataFrame) -> DataFrame:
    """Return the rows from the earliest release."""
    return history.filter(F.col("release") == history.agg(F.min("release")).first()[0])


def with_removed_flag(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``removed``: whether the row's id is missing from the current places."""
    current_ids = places.select("id", F.lit(False).alias("removed"))
    return df.join(current_ids, "id", "left").withColumn("removed", F.isnull("removed"))


def get_last_known_records(history: DataFrame, *fields: Column) -> DataFrame:
    """Return each id's first and last release, row count, and ``fields`` as of its last release."""
    aggregated = history.groupBy("id").agg(
        F.min("release").alias("first_release"),
        F.max("release").alias("last_release"),
        F.count("*").cast("int").alias("n_releases"),
        F.max_by(F.struct(*fields), "release").alias("last"),
    )
    return aggregated.select(
        "id", "first_release", "last_release", "n_releases", "last.*"
    )


def field_deltas(places: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the 24 change columns for each current place against each earlier release that contains it."""
    pairs = release_features(history, "_base").join(release_features(places), "id")
    return pairs.select(
        "id", F.col("release_base").alias("base_release"), *change_columns()
    )


def churn_summary(places: DataFrame, history: DataFrame) -> DataFrame:
    """Count the places kept, removed, added or changed since each earlier release."""

    def count_changed(change_cols: Sequence[str]) -> Column:
        return F.count_if(
            F.col("is_kept") & reduce(or_, [F.col(name) != 0 for name in change_cols])
        )

    pairs = release_features(history, "_base").join(
        release_features(places), "id", "left"
    )
    changes = pairs.select(
        "release_base", F.isnotnull("release").alias("is_kept"), *change_columns()
    )
    counts = changes.groupBy(F.col("release_base").alias("base_release")).agg(
        F.count_if("is_kept").alias("n_kept"),
        F.count_if(~F.col("is_kept")).alias("n_removed"),
        count_changed(CHANGE_COLUMNS).alias("n_changed"),
        count_changed(["name_changed"]).alias("n_renamed"),
        count_changed(["category_changed"]).alias("n_recategorized"),
        count_changed([f"lost_{kind}" for kind in CONTACT_KINDS]).alias(
            "n_lost_contact"
        ),
    )
    return counts.select(
        "base_release",
        "n_kept",
        "n_removed",
        (places.agg(F.count("*")).scalar() - F.col("n_kept")).alias("n_added"),
        "n_changed",
        "n_renamed",
        "n_recategorized",
        "n_lost_contact",
        F.try_divide("n_changed", "n_kept").alias("changed_share"),
    )


def change_log(
    observations: DataFrame,
    releases: Sequence[str],
    group_cols: Sequence[str] = (),
    with_counts: bool = False,
) -> DataFrame:
    """Classify ids as added, removed or kept per group, for each of the consecutive ``releases`` after the first.

    Each row of ``observations`` (``id``, ``release``) is exploded to its own release and the
    next one, so a single aggregation replaces one outer join per pair of releases.
    ``with_counts`` adds the id's row counts in the two releases as ``n_now`` and ``n_before``.
    """
    release_names = F.lit(list(releases)).cast("array<string>")
    indexed = observations.filter(F.col("release").isin(list(releases))).select(
        *group_cols,
        "id",
        (F.array_position(release_names, F.col("release")) - 1)
        .cast("int")
        .alias("seen_in"),
    )
    exploded = indexed.withColumn(
        "entry", F.explode(F.array("seen_in", F.col("seen_in") + 1))
    )
    is_current = F.col("seen_in") == F.col("entry")
    change_type = (
        F.when(F.col("n_before") == 0, "added")
        .when(F.col("n_now") > 0, "kept")
        .otherwise("removed")
    )
    grouped = exploded.filter(F.col("entry").between(1, len(releases) - 1)).groupBy(
        "entry", *group_cols, "id"
    )
    changes = grouped.agg(
        F.count_if(is_current).alias("n_now"), F.count_if(~is_current).alias("n_before")
    ).select(
        F.get(release_names, F.col("entry")).alias("release"),
        *group_cols,
        "id",
        F.get(release_names, F.col("entry") - 1).alias("previous_release"),
        change_type.alias("change"),
        "n_now",
        "n_before",
    )
    return changes if with_counts else changes.drop("n_now", "n_before")


def compute_turnover(
    areas: DataFrame, observations: DataFrame, area_col: str, releases: Sequence[str]
) -> DataFrame:
    """Count total, added and removed places per area for each of the consecutive ``releases``.

    ``observations`` must have ``area_col``, ``id`` and ``release``, and is scanned once. Change metrics
    are null for the first release, which has no predecessor.
    """
    # The first release's count comes from the second one's change log entry, so a single release is listed twice.
    log_releases = list(releases) * 2 if len(releases) == 1 else list(releases)
    changes = change_log(observations, log_releases, [area_col], with_counts=True)
    change_counts = changes.groupBy(area_col, F.col("release").alias("entry")).agg(
        *[F.sum(name).alias(name) for name in ("n_now", "n_before")],
        *[
            F.count_if(F.col("change") == change).alias(f"n_{change}")
            for change in ("added", "removed", "kept")
        ],
    )
    area_releases = areas.select(
        area_col,
        F.posexplode(F.lit(list(releases)).cast("array<string>")).alias(
            "number", "release"
        ),
    )
    entry_release = F.get(
        F.lit(log_releases).cast("array<string>"), F.greatest("number", F.lit(1))
    )
    counts = (
        area_releases.withColumn("entry", entry_release)
        .join(change_counts, [area_col, "entry"], "left")
        .fillna(0)
    )
    has_previous = F.col("number") > 0
    return counts.select(
        area_col,
        "release",
        F.when(has_previous, F.col("n_now"))
        .otherwise(F.col("n_before"))
        .alias("n_places"),
        *[
            F.when(has_previous, F.col(name)).alias(name)
            for name in ("n_added", "n_removed")
        ],
        F.when(
            has_previous,
            F.try_divide("n_removed", F.col("n_kept") + F.col("n_removed")),
        ).alias("removal_rate"),
    )


def merge_release(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a release's processed places by id into ``existing``, which also has a ``retired`` flag.

    Places missing from the release are soft-deleted as ``retired`` and keep their last values. ``action``
    records each place's merge outcome, and ``is_news`` whether its row differs from the existing one.
    """
    record = F.struct(*incoming.drop("id").columns)
    old, new = F.col("old"), F.col("new")
    target = existing.select("id", record.alias("old"), "retired")
    source = incoming.select("id", record.alias("new"))
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retired")
        .when(old == new, "unchanged")
    )
    merged = target.join(source, "id", "full").withColumns(
        {"action": action.otherwise("updated"), "record": F.coalesce(new, old)}
    )
    is_changed = F.col("action").isin("inserted", "updated") | (
        new.isNull() != F.col("retired")
    )
    return merged.select(
        "id",
        "action",
        is_changed.alias("is_news"),
        "record.*",
        new.isNull().alias("retired"),
    )
