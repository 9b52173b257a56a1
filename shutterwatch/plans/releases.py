"""Jobs that analyze place history: changes, removals and staleness across releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.geo import with_point_coordinates
from shutterwatch.functions.text import null_to_empty
from shutterwatch.functions.timestamps import days_until
from shutterwatch.operators import history
from shutterwatch.operators.counts import value_counts, with_share
from shutterwatch.operators.flatten import DEFAULT_AS_OF, flatten_places, last_update
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.matching import embedded_id, derive_entry_labels
from shutterwatch.session import materialize
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def release_field_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field-level deltas between each current place and its record in each earlier release."""
    return history.field_deltas(*_read_places_and_history(spark, data_dir))


def release_churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize churn since each earlier release, to help choose a lookback window with enough signal."""
    return history.churn_summary(*_read_places_and_history(spark, data_dir))


def release_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Log the places added, removed or kept in each release; if ``release`` is set, overwrite only that partition."""
    places, place_history = _read_places_and_history(spark, data_dir)
    place_releases = places.unionByName(place_history).select("id", "release")
    releases = history.collect_release_names(place_releases)
    if release is not None:
        if release not in releases:
            raise ValueError(f"No release {release}; there are {releases}")
        releases = releases[: releases.index(release) + 1][-2:]
    log_table = Store(spark, out_dir).table("change_log", "release")
    return log_table.write(
        history.change_log(place_releases, releases), parts=releases[1:]
    )


def removed_place_labels(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Label places missing from the current release as closed, using their last known record."""
    places, place_history = _read_places_and_history(spark, data_dir)
    columns = [
        null_to_empty("names.primary").alias("name"),
        _category(),
        F.col("geometry"),
    ]
    removed = with_point_coordinates(
        history.get_last_known_records(place_history, *columns).join(
            places, "id", "left_anti"
        )
    )
    labels = removed.select(
        "id",
        F.lit("closed").alias("label"),
        "first_release",
        "last_release",
        "name",
        "category_primary",
        "lat",
        "lon",
    )
    return Store(spark, out_dir).table("removal_labels").write(labels)


def removal_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare removals with the provider's closure labels to check whether removal indicates closure."""
    places, place_history = _read_places_and_history(spark, data_dir)
    latest = history.with_removed_flag(
        history.get_last_known_records(
            place_history, embedded_id(spark).alias("poi_id")
        ),
        places,
    )
    labeled = join_lookup(
        latest,
        derive_entry_labels(read_table(spark, data_dir, "poi_details")),
        ["poi_id"],
        spread_by="id",
    )
    provider_label = F.coalesce("label", F.lit("unknown")).alias("provider_label")
    return with_share(
        value_counts(labeled, "removed", provider_label, name="n_places"),
        ["removed"],
        "n_places",
    )


def category_removal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's closure risk from its removal rate since each earlier release."""
    places, place_history = _read_places_and_history(spark, data_dir)
    per_category = history.with_removed_flag(place_history, places).groupBy(
        "release", _category()
    )
    counts = per_category.agg(
        F.count("*").alias("n_places"), F.count_if("removed").alias("n_removed")
    )
    release_rates = counts.groupBy("release").agg(
        (F.sum("n_removed") / F.sum("n_places")).alias("release_rate")
    )
    rates = counts.join(release_rates, "release").withColumn(
        "removal_rate", F.expr("n_removed / n_places")
    )
    return rates.withColumn("lift", F.try_divide("removal_rate", "release_rate")).drop(
        "release_rate"
    )


def merge_release_update(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the current release into the stored processed table and soft-delete removed places as ``retired``.

    The table is initialized from the latest historical release. The write is skipped if the merge changes nothing.
    """
    places, place_history = _read_places_and_history(spark, data_dir)
    table = Store(spark, out_dir).table("merged_places")
    existing = table.read_or_write(
        lambda: flatten_places(
            history.filter_latest_release(place_history), as_of
        ).withColumn("retired", F.lit(False))
    )
    merged = materialize(history.merge_release(existing, flatten_places(places, as_of)))
    if not merged.filter("is_news").isEmpty():
        table.add(merged.drop("action", "is_news"))
    return merged.select(
        "id",
        "action",
        "name",
        "category_primary",
        "website",
        "phone",
        "source_count",
        "last_update",
    )


def approx_staleness_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Compute approximate quantiles of days since the last update, per historical release and category."""
    updates = read_table(spark, data_dir, "place_history").select(
        "release", _category(), last_update().alias("moment")
    )
    ages = updates.withColumn("days", days_until("moment", as_of))
    age_stats = ages.groupBy("release", "category_primary").agg(
        F.count("days").alias("n_rows"),
        F.percentile_approx(
            "days", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)
    }
    return (
        age_stats.filter(F.col("n_rows") > 0)
        .withColumns(quantile_columns)
        .drop("quantiles")
    )


def _read_places_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "places"), read_table(
        spark, data_dir, "place_history"
    )


def _category() -> Column:
    return null_to_empty("categories.primary").alias("category_primary")
