"""Jobs that label places from provider data, plan labelling runs and report on the results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.text import file_key
from shutterwatch.operators import matching
from shutterwatch.operators.assembly import build_training_table, select_trusted_labels
from shutterwatch.operators.boxes import join_places_to_cities
from shutterwatch.operators.counts import label_flags, value_counts, with_share
from shutterwatch.operators.flatten import DEFAULT_AS_OF, place_points
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.matching import (
    label_from_entries,
    label_from_searches,
    extract_match_keys,
)
from shutterwatch.operators.work_queue import work_queue, workload
from shutterwatch.plans import inputs
from shutterwatch.plans.inputs import (
    load_labels,
    load_captured_responses,
    load_selected_places,
    label_table,
)
from shutterwatch.plans.training_data import store_training_set
from shutterwatch.session import materialize
from shutterwatch.sources.answer_files import build_search_key_text
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table

PLACES_PER_CHECKPOINT = 1_000_000

# Each checkpoint rescans the provider responses, so cap the number of batches per match route.
_MAX_CHECKPOINTS_PER_ROUTE = 8
_CITY_PLACE_KEY = ["city", "place_id"]


def label_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    city: str | None = None,
    start: int = 0,
    limit: int | None = None,
    cache_only: bool = False,
    places_per_save: int = PLACES_PER_CHECKPOINT,
) -> DataFrame:
    """Match places to provider POIs by embedded id or captured search, and label them open or closed.

    ``start`` and ``limit`` select a slice of the work queue. Labels are appended to the label table
    used for training: id matches first, then search matches, each split into batches if they exceed
    ``places_per_save``. A restart skips places that are already saved. With ``cache_only``, the label
    table is not modified, and places that need an uncaptured response are skipped.
    """
    store = Store(spark, out_dir)
    places = load_selected_places(spark, data_dir, city, start, limit)
    keys = extract_match_keys(places)

    if cache_only:
        responses = load_captured_responses(store, data_dir)
        labels = store.table("cache_only_labels").write(
            label_from_searches(keys, *responses, captured_only=True)
        )
        n_skipped = places.agg(F.count("*")).scalar() - F.col("n_labeled")
        coverage = value_counts(labels, name="n_labeled").withColumn(
            "n_skipped", n_skipped
        )
        store.report(label_coverage=coverage, **_label_counts(labels))
        return labels

    table = label_table(store)
    origin = inputs.EVERYWHERE if city is None else inputs.NEW
    in_scope = (F.col("city") == (city or "")) & (F.col("origin") == origin)
    is_restart = table.exists()
    pending = (
        keys.join(table.read_all().filter(in_scope), "place_id", "left_anti")
        if is_restart
        else keys
    )
    _label_and_save(
        store,
        data_dir,
        pending.withColumn("city", F.lit(city or "")),
        origin,
        places_per_save,
    )
    labels = table.read_all().filter(in_scope).select(*matching.LABEL_COLUMNS)
    labels = labels.join(keys, "place_id", "left_semi") if is_restart else labels
    store.report(**_label_counts(labels))
    return labels


def label_places_cache_only(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Label only the places whose provider responses have all been captured."""
    return label_places(spark, data_dir, out_dir=out_dir, cache_only=True)


def label_places_resume(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted run: keep the ``place_labels`` checkpoint and label each city's remaining places."""
    store = Store(spark, out_dir)
    _load_checkpoint(store, data_dir)
    stored_labels = _backfill_city_labels(
        store, data_dir, _city_places(spark, data_dir)
    )
    earliest = F.min_by(
        F.struct("label", "match_status", "match_score", "origin"), "label_id"
    )
    return (
        stored_labels.groupBy(*_CITY_PLACE_KEY)
        .agg(earliest.alias("earliest"))
        .select(*_CITY_PLACE_KEY, "earliest.*")
    )


def onboard_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Label every city missing from ``place_labels`` and rebuild the training table from all cities' labels.

    Cities with existing labels are skipped, even if incomplete. ``origin`` distinguishes stored from new cities.
    """
    store = Store(spark, out_dir)
    existing_cities = (
        _load_checkpoint(store, data_dir)
        .select("city")
        .distinct()
        .withColumn("origin", F.lit("stored"))
    )
    new_boxes = read_table(spark, data_dir, "city_boxes").join(
        existing_cities, "city", "left_anti"
    )
    labels = _backfill_city_labels(
        store,
        data_dir,
        join_places_to_cities(read_table(spark, data_dir, "places"), new_boxes),
    )
    training_rows = build_training_table(
        inputs.load_flattened_places(store, data_dir, as_of),
        labels,
        inputs.load_url_cache(store, data_dir),
    )
    with_origin = join_lookup(
        store_training_set(store, training_rows), existing_cities, ["city"]
    ).fillna({"origin": "new"})
    feature_cols = (
        "category_primary",
        "source_datasets",
        "days_since_update",
        "url_alive",
        "contact_richness",
    )
    return with_origin.select("id", "city", "origin", "y", "weight", *feature_cols)


def label_places_offline(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Label all places against a bulk export of the provider's POIs, without captured searches."""
    store = Store(spark, out_dir)
    keys = extract_match_keys(read_table(spark, data_dir, "places"))
    details = read_table(spark, data_dir, "poi_details")
    labels = store.table("offline_labels").write(label_from_entries(keys, details))
    store.report(**_label_counts(labels))
    return labels


def score_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every captured search candidate by distance, name, phone and web domain."""
    keys = extract_match_keys(read_table(spark, data_dir, "places"))
    with_candidates = matching.with_captured_candidates(
        keys, read_table(spark, data_dir, "poi_searches")
    )
    scored = matching.score_candidates(with_candidates.filter("was_searched"))
    # With inline(), Spark would add a non-empty filter on the array and evaluate the scoring expression twice.
    return scored.select("place_id", F.inline_outer("candidates")).filter(
        F.isnotnull("position")
    )


def nearest_poi_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest provider POIs within 1 km of each place."""
    points = place_points(read_table(spark, data_dir, "places")).withColumnRenamed(
        "id", "place_id"
    )
    return matching.nearest_entries(points, read_table(spark, data_dir, "poi_details"))


def search_cache_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each captured search's cache key and count the distinct requests per key to detect collisions."""
    request_text = build_search_key_text().alias("question")
    searches = (
        read_table(spark, data_dir, "poi_searches")
        .select("search_id", request_text)
        .distinct()
    )
    keyed_searches = searches.withColumn("cache_key", file_key("question"))
    request_counts = keyed_searches.groupBy("cache_key").agg(
        F.count_distinct("question").alias("requests_sharing")
    )
    return join_lookup(keyed_searches, request_counts, ["cache_key"]).select(
        "search_id", "cache_key", "requests_sharing"
    )


def labeling_work_queue(
    spark: SparkSession, data_dir: str, *, start: int = 0, limit: int | None = None
) -> DataFrame:
    """Order each city's places for labelling, cheap id lookups first, in batches of 50."""
    return work_queue(_city_places(spark, data_dir), ["city"], start, limit)


def labeling_workload(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return labelling progress and the number of remaining provider calls per city."""
    counts = workload(
        _city_places(spark, data_dir), load_labels(Store(spark, out_dir), data_dir)
    )
    return (
        read_table(spark, data_dir, "city_boxes")
        .select("city")
        .join(counts, "city", "left")
        .fillna(0)
    )


def label_drift(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compare the stored training labels with labels recomputed from the latest captured provider responses."""
    store = Store(spark, out_dir)
    stored_labels = select_trusted_labels(load_labels(store, data_dir)).selectExpr(
        "id AS place_id", "match_status AS stored_status", "label AS stored_label"
    )
    group_cols = ["stored_status", "stored_label"]
    keys = extract_match_keys(read_table(spark, data_dir, "places")).join(
        stored_labels, "place_id"
    )
    fresh_labels = label_from_searches(
        keys, *load_captured_responses(store, data_dir), keep=group_cols
    )
    counts = value_counts(
        fresh_labels,
        *group_cols,
        F.coalesce("label", F.lit("none")).alias("fresh_label"),
        name="n_places",
    )
    return with_share(counts, group_cols, "n_places")


def label_distribution(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count labels (including nulls) and match statuses per city."""
    unpivoted = load_labels(Store(spark, out_dir), data_dir).unpivot(
        "city", ["label", "match_status"], "field", "value"
    )
    counts = value_counts(
        unpivoted.filter("field = 'label' OR value IS NOT NULL"),
        "city",
        "field",
        "value",
    )
    return with_share(counts, ["city", "field"])


def city_label_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Summarise labels for every city that has places, and report the cities with no labels."""
    store = Store(spark, out_dir)
    labels = load_labels(store, data_dir)
    flag_cols = label_flags(F.col("label"))
    place_counts = labels.groupBy("city", F.col("place_id").alias("id")).agg(
        F.count("*").alias("n_merged"),
        *[F.sum(flag).alias(name) for name, flag in flag_cols.items()],
        *[
            F.count_if(F.col("match_status") == f"{route}_match").alias(route)
            for route in ("direct", "search")
        ],
    )
    places = _city_places(spark, data_dir).select(
        "city", "id", F.lit(1).alias("in_city")
    )
    totals = {
        name: F.sum(F.col(name) * F.col("in_city"))
        for name in ("n_merged", *flag_cols, "direct", "search")
    }
    ratio_numerators = {
        "closure_rate": "n_closed",
        "direct_share": "direct",
        "search_share": "search",
    }
    by_city = places.join(place_counts, ["city", "id"], "full").groupBy("city")
    summary = by_city.agg(
        F.count("in_city").alias("n_places"),
        (F.count("n_merged") > 0).alias("has_labels"),
        *[
            F.coalesce(totals[name], F.lit(0)).alias(name)
            for name in ("n_merged", *flag_cols)
        ],
        *[
            (totals[numerator] / totals["n_merged"]).alias(name)
            for name, numerator in ratio_numerators.items()
        ],
    )
    summary = store.table("city_label_summary").write(
        summary.filter(F.col("n_places") > 0)
    )
    store.report(
        cities_without_labels=summary.filter("NOT has_labels").select(
            "city", "n_places"
        )
    )
    return summary


def _city_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_places_to_cities(
        read_table(spark, data_dir, "places"), read_table(spark, data_dir, "city_boxes")
    )


def _load_checkpoint(store: Store, data_dir: str) -> DataFrame:
    """Append any ``place_labels`` rows missing from the stored label table and return the checkpoint."""
    checkpoint = inputs.read_table_or_empty(store, data_dir, "place_labels")
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in ("poi_id", "poi_name", "date_closed")
    }
    missing_cols |= {
        "suspected_closed": F.lit(None).cast("boolean"),
        "search_distance": F.lit(None).cast("double"),
    }
    labels = checkpoint.withColumns(
        {**missing_cols, "origin": F.lit(inputs.CHECKPOINT)}
    )
    label_table(store).append_missing(labels, ["origin", "label_id"])
    return checkpoint


def _backfill_city_labels(store: Store, data_dir: str, places: DataFrame) -> DataFrame:
    """Label places that have no label row for their ``city`` and return all cities' stored labels."""
    table = label_table(store)
    has_city = F.col("origin") != inputs.EVERYWHERE
    pending = extract_match_keys(places, keep=["city"]).join(
        table.read_all().filter(has_city), _CITY_PLACE_KEY, "left_anti"
    )
    _label_and_save(store, data_dir, pending, inputs.NEW, PLACES_PER_CHECKPOINT)
    return table.read_all().filter(has_city)


def _label_and_save(
    store: Store, data_dir: str, keys: DataFrame, origin: str, places_per_save: int
) -> None:
    """Append labels to the label table in batches, cheap id matches first. ``keys`` must have a ``city`` column."""
    table = label_table(store)
    keys = materialize(keys)
    details, searches = load_captured_responses(store, data_dir)

    def write_batch(batch: DataFrame, by_search: bool) -> None:
        passthrough_cols = ["city"]
        matches = (
            matching.search_matches(batch, searches, passthrough_cols)
            if by_search
            else matching.direct_matches(batch, passthrough_cols)
        )
        labels = matching.label_matches(matches, details, passthrough_cols)
        table.add(
            labels.withColumns(
                {"label_id": F.lit(inputs.MAX_LABEL_ID), "origin": F.lit(origin)}
            )
        )

    for by_search, n_places in sorted(
        value_counts(keys, F.isnull("embedded_id")).collect()
    ):
        n_batches = min(
            math.ceil(n_places / places_per_save), _MAX_CHECKPOINTS_PER_ROUTE
        )
        for batch_index in range(n_batches):
            write_batch(
                keys.filter(F.pmod(F.xxhash64("place_id"), n_batches) == batch_index),
                by_search,
            )
    if not table.exists():
        write_batch(keys, by_search=False)


def _label_counts(labels: DataFrame) -> dict[str, DataFrame]:
    return {
        f"{column}_counts": value_counts(labels, column)
        for column in ("label", "match_status")
    }
