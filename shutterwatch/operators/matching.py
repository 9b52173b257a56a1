"""Match places to provider entries and derive open/closed labels from the matches.

Places with an embedded provider id are looked up directly. The rest are matched to the best of up
to five candidates, taken from a captured search or from the nearest entries in a bulk export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.geo import is_valid_coordinate, with_point_coordinates
from shutterwatch.functions.lists import first_item
from shutterwatch.functions.numbers import to_indicator
from shutterwatch.functions.similarity import (
    pruned_name_similarities,
    name_similarities,
)
from shutterwatch.functions.text import (
    first_non_empty,
    null_to_empty,
    empty_to_null,
    phone_digits,
    web_domain,
)
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.nearest import find_nearest_neighbors

# The dataset name that identifies the provider in a place's sources.
DATASET_CONF_KEY = "spark.shutterwatch.provider.dataset"
DEFAULT_DATASET = "PoiRef"

# Distance and name similarity thresholds for accepting a search match.
MAX_DISTANCE_M = 100.0
MIN_NAME_SIMILARITY = 0.5
UNKNOWN_DISTANCE_M = 9999.0

# Component weights of a candidate's score.
DISTANCE_WEIGHT = 0.4
NAME_WEIGHT = 0.4
PHONE_WEIGHT = 0.1
DOMAIN_WEIGHT = 0.1

CANDIDATES_PER_SEARCH = 5
SEARCH_RADIUS_M = 1000.0
SEARCH_DECIMALS = 5
SEARCH_KEY_COLUMNS = ("asked_lat", "asked_lon", "name")

LABEL_COLUMNS = (
    "place_id",
    "poi_id",
    "poi_name",
    "date_closed",
    "label",
    "suspected_closed",
    "match_status",
    "match_score",
    "search_distance",
)


def embedded_id(spark: SparkSession) -> Column:
    """Return the record id of a raw place's first provider source, or null if it is missing or empty."""
    position = F.array_position(
        "sources.dataset", spark.conf.get(DATASET_CONF_KEY, DEFAULT_DATASET)
    ).cast("int")
    return empty_to_null(F.get("sources.record_id", position - 1))


def extract_match_keys(places: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project raw places to the columns needed for matching, so nothing else is read or shuffled."""
    has_coordinates = {"lon", "lat"} <= set(places.columns)
    keys = places.select(
        *keep,
        F.col("id").alias("place_id"),
        embedded_id(places.sparkSession).alias("embedded_id"),
        null_to_empty("names.primary").alias("name"),
        phone_digits(first_item("phones")).alias("digits"),
        web_domain(first_item("websites")).alias("domain"),
        *(["lon", "lat"] if has_coordinates else ["geometry"]),
    )
    return keys if has_coordinates else with_point_coordinates(keys).drop("geometry")


def with_search_key(df: DataFrame) -> DataFrame:
    """Add the rounded coordinates that, together with ``name``, form the search join key."""
    return df.withColumns(
        {f"asked_{axis}": F.round(axis, SEARCH_DECIMALS) for axis in ("lat", "lon")}
    )


def with_captured_candidates(keys: DataFrame, searches: DataFrame) -> DataFrame:
    """Add the ``candidates`` from each place's latest captured search and a ``was_searched`` flag."""

    def to_candidate(result: Column) -> Column:
        candidate_id = first_non_empty(
            result["poi_id"], result["legacy_id"], result["id"]
        )
        fields = _comparison_columns(
            candidate_id, result["name"], result["tel"], result["website"]
        )
        return F.when(
            result.isNotNull(), F.struct(*fields, result["distance"].alias("distance"))
        )

    latest = (
        with_search_key(searches)
        .groupBy(*SEARCH_KEY_COLUMNS)
        .agg(F.max_by("candidates", "search_id").alias("candidates"))
    )
    joined = join_lookup(
        with_search_key(keys),
        latest.withColumn("was_searched", F.lit(True)),
        SEARCH_KEY_COLUMNS,
        spread_by="place_id",
    )
    candidates = F.transform("candidates", to_candidate).alias("candidates")
    return joined.select(
        *keys.columns, candidates, F.isnotnull("was_searched").alias("was_searched")
    )


def nearest_entries(points: DataFrame, details: DataFrame) -> DataFrame:
    """Return ``position``, ``poi_id`` and ``distance`` of the entries nearest each ``place_id``, ``lat``, ``lon``."""
    has_valid_coords = is_valid_coordinate(F.col("lat"), F.col("lon"))
    queries = points.filter(has_valid_coords).select(
        F.col("place_id").alias("query_id"), "lat", "lon"
    )
    entries = details.filter(has_valid_coords).select(
        F.col("poi_id").alias("id"), "lat", "lon"
    )
    neighbors = find_nearest_neighbors(
        queries, entries, SEARCH_RADIUS_M, CANDIDATES_PER_SEARCH
    )
    return neighbors.selectExpr(
        "query_id AS place_id", "rank AS position", "id AS poi_id", "distance"
    )


def with_nearest_candidates(keys: DataFrame, details: DataFrame) -> DataFrame:
    """Add the nearest entries as ``candidates``."""
    neighbors = nearest_entries(keys, details)
    fields = _comparison_columns(
        F.col("poi_id"), F.col("name"), F.col("tel"), F.col("website")
    )
    entries = details.select("poi_id", F.struct(*fields).alias("traits"))
    enriched = join_lookup(neighbors, entries, ["poi_id"], "inner")
    candidate = F.struct("position", "traits.*", "distance")
    candidate_lists = enriched.groupBy("place_id").agg(
        F.sort_array(F.collect_list(candidate)).alias("candidates")
    )
    return keys.join(candidate_lists, "place_id", "left").withColumn(
        "was_searched", F.lit(True)
    )


def score_candidates(places: DataFrame, contenders_only: bool = False) -> DataFrame:
    """Replace ``candidates`` with an array of the non-null candidates and their scores.

    Candidates stay in an array on the place's row, so selecting the best one needs no shuffle.
    Name comparison dominates the cost; ``contenders_only`` prunes candidates that cannot win with any name.
    """

    def build_features(candidate: Column, similarity: Column) -> dict[str, Column]:
        default_distance = F.lit(UNKNOWN_DISTANCE_M)
        return {
            "distance": F.coalesce(
                F.nanvl(candidate["distance"], default_distance), default_distance
            ),
            "name_similarity": similarity,
            "phone_match": (F.col("digits") != "")
            & (F.col("digits") == candidate["digits"]),
            "domain_match": (F.col("domain") != "")
            & (F.col("domain") == candidate["domain"]),
        }

    def compare_candidate(candidate: Column, index: Column) -> Column:
        similarity = F.get("similarities", index)
        features = F.struct(
            (index + 1).alias("position"),
            candidate["candidate_id"].alias("candidate_id"),
            *[
                column.alias(name)
                for name, column in build_features(candidate, similarity).items()
            ],
        )
        return F.when(candidate.isNotNull() & similarity.isNotNull(), features)

    def compute_score(features: Column | dict[str, Column]) -> Column:
        distance_score = F.greatest(
            F.lit(0.0), (MAX_DISTANCE_M - features["distance"]) / MAX_DISTANCE_M
        )
        return (
            DISTANCE_WEIGHT * distance_score
            + NAME_WEIGHT * features["name_similarity"]
            + PHONE_WEIGHT * to_indicator(features["phone_match"])
            + DOMAIN_WEIGHT * to_indicator(features["domain_match"])
        )

    def compute_similarity_offset(candidate: Column) -> Column:
        return F.when(
            candidate.isNotNull(),
            compute_score(build_features(candidate, F.lit(0.0))) / NAME_WEIGHT,
        )

    if contenders_only:
        similarities = pruned_name_similarities(
            "name",
            "candidates.name",
            F.transform("candidates", compute_similarity_offset),
        )
    else:
        similarities = name_similarities("name", "candidates.name")
    compared = F.array_compact(F.transform("candidates", compare_candidate))
    scored = F.transform(
        compared, lambda features: features.withField("score", compute_score(features))
    )
    return (
        places.withColumn("similarities", similarities)
        .withColumn("candidates", scored)
        .drop("similarities")
    )


def direct_matches(keys: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Match places by embedded id, without a search. Returns the same schema as :func:`select_best_match`."""
    return keys.filter(F.isnotnull("embedded_id")).select(
        *keep,
        "place_id",
        F.lit("direct_match").alias("match_status"),
        *[
            F.lit(None).cast("double").alias(name)
            for name in ("match_score", "search_distance")
        ],
        F.col("embedded_id").alias("wanted_id"),
        F.lit(False).alias("lacks_search"),
    )


def search_matches(
    keys: DataFrame, searches: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Match places without an embedded id using captured searches."""
    return select_best_match(
        with_captured_candidates(keys.filter(F.isnull("embedded_id")), searches), keep
    )


def captured_matches(
    keys: DataFrame, searches: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the union of direct matches and matches from captured searches."""
    return direct_matches(keys, keep).unionByName(search_matches(keys, searches, keep))


def select_best_match(places: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select each place's best candidate and derive ``match_status`` and the entry to look up (``wanted_id``).

    The highest score wins, with ties broken by earliest position. Only that candidate is checked
    against the distance and name thresholds; there is no fallback to the runner-up.
    """
    scored = score_candidates(places, contenders_only=True)
    sort_keys = F.transform(
        "candidates",
        lambda c: F.struct(F.rint(c["score"] * 1e9), -c["position"], c.alias("best")),
    )
    # The explode blocks predicate pushdown, so downstream filters do not re-evaluate the scoring.
    with_best = scored.withColumn(
        "best", F.explode(F.array(F.array_max(sort_keys)["best"]))
    )
    status = (
        F.when(F.isnull("best"), "search_not_found")
        .when(F.col("best.distance") > MAX_DISTANCE_M, "search_rejected_distance")
        .when(
            F.col("best.name_similarity") < MIN_NAME_SIMILARITY,
            "search_rejected_name_similarity",
        )
        .otherwise("search_match")
    )
    return with_best.select(
        *keep,
        "place_id",
        status.alias("match_status"),
        F.col("best.score").alias("match_score"),
        F.col("best.distance").alias("search_distance"),
        F.when(status == "search_match", F.col("best.candidate_id")).alias("wanted_id"),
        (~F.col("was_searched")).alias("lacks_search"),
    )


def derive_entry_labels(details: DataFrame) -> DataFrame:
    """Label each entry: closed if it has a closing date, else suspected_closed if reported closed, else open."""
    is_reported_closed = F.coalesce(
        F.array_contains("unresolved_flags", "closed"), F.lit(False)
    )
    label = (
        F.when(F.col("date_closed") != "", "closed")
        .when(is_reported_closed, "suspected_closed")
        .otherwise("open")
    )
    return details.select(
        "poi_id",
        F.col("name").alias("poi_name"),
        "date_closed",
        label.alias("label"),
        is_reported_closed.alias("suspected_closed"),
    )


def label_matches(
    matches: DataFrame,
    details: DataFrame,
    keep: Sequence[str] = (),
    captured_only: bool = False,
) -> DataFrame:
    """Join matches to entry labels; ``captured_only`` drops places whose search or entry was not captured."""
    entry_labels = derive_entry_labels(details).withColumn("wanted_id", F.col("poi_id"))
    labels = join_lookup(matches, entry_labels, ["wanted_id"], spread_by="place_id")
    is_entry_missing = F.isnotnull("wanted_id") & F.isnull("poi_id")
    if captured_only:
        labels = labels.filter(~is_entry_missing & ~F.col("lacks_search"))
    is_dangling_id = is_entry_missing & (F.col("match_status") == "direct_match")
    updated_columns = {
        "match_status": F.when(is_dangling_id, "id_not_found").otherwise(
            F.col("match_status")
        ),
        "suspected_closed": F.coalesce("suspected_closed", F.lit(False)),
    }
    return labels.withColumns(updated_columns).select(*keep, *LABEL_COLUMNS)


def label_from_searches(
    keys: DataFrame,
    details: DataFrame,
    searches: DataFrame,
    keep: Sequence[str] = (),
    captured_only: bool = False,
) -> DataFrame:
    """Label the output of :func:`extract_match_keys` using captured provider entries and search results."""
    return label_matches(
        captured_matches(keys, searches, keep), details, keep, captured_only
    )


def label_from_entries(keys: DataFrame, details: DataFrame) -> DataFrame:
    """Label the output of :func:`extract_match_keys` using only a bulk export of provider entries."""
    nearest_matches = select_best_match(
        with_nearest_candidates(keys.filter(F.isnull("embedded_id")), details)
    )
    return label_matches(direct_matches(keys).unionByName(nearest_matches), details)


def _comparison_columns(
    poi_id: Column, name: Column, phone: Column, website: Column
) -> list[Column]:
    """Return the normalized columns used to compare a candidate, regardless of its source."""
    contact_columns = [
        phone_digits(phone).alias("digits"),
        web_domain(website).alias("domain"),
    ]
    return [poi_id.alias("candidate_id"), name.alias("name"), *contact_columns]
