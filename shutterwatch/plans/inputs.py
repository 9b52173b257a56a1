"""Load job inputs by combining the input tables with the output of earlier jobs in the same store.

Input tables are read-only. New provider responses, probes, URL statuses and labels are written to
the store, and these loaders expose them to jobs that share the same ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.operators import assembly
from shutterwatch.operators.boxes import join_places_to_cities, select_cities
from shutterwatch.operators.flatten import DEFAULT_AS_OF, flatten_attributes
from shutterwatch.operators.work_queue import work_queue
from shutterwatch.sources import folders
from shutterwatch.sources.store import Store, StoredTable
from shutterwatch.sources.tables import create_empty_table, read_table, get_table_path
from shutterwatch.sources.url_cache import read_cache_json

RESPONSE_LOG = "provider_answers"
PROBE_LOG = "url_probes"
URL_CACHE = "url_status"
LABELS = "labels"

# Values of the label table's origin column: the input table, a per-city run, or a run over all places.
CHECKPOINT = "checkpoint"
NEW = "new"
EVERYWHERE = "everywhere"

# Assigned to new labels so they sort after all checkpoint rows.
MAX_LABEL_ID = (1 << 63) - 1


def load_selected_places(
    spark: SparkSession,
    data_dir: str,
    city: str | None,
    start: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Load raw places for ``city`` (all places if ``None``); ``start`` and ``limit`` slice their work queue."""
    places = read_table(spark, data_dir, "places")
    if city is not None:
        places = join_places_to_cities(
            places, select_cities(read_table(spark, data_dir, "city_boxes"), [city])
        )
    if start or limit:
        places = places.join(
            work_queue(places, start=start, limit=limit), "id", "left_semi"
        )
    return places


def load_captured_responses(store: Store, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the provider's POI details and search responses. The latest stored response per request takes precedence."""
    details, searches = (
        read_table_or_empty(store, data_dir, name)
        for name in ("poi_details", "poi_searches")
    )
    response_log = store.table(RESPONSE_LOG)
    if not response_log.exists():
        return details, searches

    responses = response_log.read_all().filter(F.col("outcome") == "answered")
    details_by_id = responses.filter(F.col("kind") == "details").groupBy("poi_id")
    latest_entries = details_by_id.agg(F.max_by("entry", "request_no").alias("entry"))
    new_details = latest_entries.select(
        "poi_id", *[f"entry.{name}" for name in details.drop("poi_id").columns]
    )
    max_search_id = searches.agg(F.coalesce(F.max("search_id"), F.lit(0))).scalar()
    new_searches = responses.filter(F.col("kind") == "search").select(
        (max_search_id + F.col("request_no")).alias("search_id"),
        "lat",
        "lon",
        "name",
        F.transform("candidates", _as_candidate).alias("candidates"),
    )
    return details.join(new_details, "poi_id", "left_anti").unionByName(
        new_details
    ), searches.unionByName(new_searches)


def load_probes(store: Store, data_dir: str) -> DataFrame:
    """Load URL probes from the input table and the store's probe log."""
    input_probes = read_table_or_empty(store, data_dir, PROBE_LOG)
    probe_log = store.table(PROBE_LOG)
    return (
        input_probes.unionByName(probe_log.read_all())
        if probe_log.exists()
        else input_probes
    )


def load_url_cache(store: Store, data_dir: str) -> DataFrame:
    """Load the latest stored URL cache, falling back to the input table and then to ``url_status.json``."""
    cache_table = store.table(URL_CACHE)
    if cache_table.exists():
        return cache_table.read()
    if folders.exists(store.spark, get_table_path(data_dir, URL_CACHE)):
        return read_table(store.spark, data_dir, URL_CACHE)
    return read_cache_json(store.spark, f"{data_dir}/{URL_CACHE}.json")


def label_table(store: Store) -> StoredTable:
    """Return the city-partitioned table that all labelling jobs write to."""
    return store.table(LABELS, "city")


def load_labels(store: Store, data_dir: str) -> DataFrame:
    """Load checkpoint and newly stored labels. Labels from a run over all places apply to each place's cities."""
    checkpoint = read_table_or_empty(store, data_dir, "place_labels")
    table = label_table(store)
    if not table.exists():
        return checkpoint
    stored_labels = table.read_all()
    join_keys = ["city", "place_id"]
    new_labels, global_labels = (
        stored_labels.filter(F.col("origin") == origin) for origin in (NEW, EVERYWHERE)
    )
    if not global_labels.isEmpty():
        places, boxes = (
            read_table(store.spark, data_dir, name) for name in ("places", "city_boxes")
        )
        missing_keys = (
            join_places_to_cities(places, boxes)
            .select("city", "id")
            .toDF(*join_keys)
            .join(new_labels, join_keys, "left_anti")
        )
        new_labels = new_labels.unionByName(
            missing_keys.join(global_labels.drop("city"), "place_id")
        )
    return checkpoint.unionByName(new_labels.select(*checkpoint.columns))


def load_labeled_places(store: Store, data_dir: str) -> DataFrame:
    """Load the flattened places that have a trusted label, joined to that label."""
    return assembly.join_trusted_labels(
        load_flattened_places(store, data_dir), load_labels(store, data_dir)
    )


def load_training_rows(
    store: Store, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Build the training table, raising ``ValueError`` if no labels exist."""
    labels = load_labels(store, data_dir)
    if labels.isEmpty():
        raise ValueError(
            f"No city has labels in {data_dir} or {store.root}; run label_places first"
        )
    return assembly.build_training_table(
        load_flattened_places(store, data_dir, as_of),
        labels,
        load_url_cache(store, data_dir),
    )


def load_scoring_rows(
    store: Store, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Build the scoring table from places that could not be labelled open or closed from provider data."""
    places = load_flattened_places(store, data_dir, as_of)
    labels = load_labels(store, data_dir)
    return assembly.build_scoring_table(places, labels, load_url_cache(store, data_dir))


def load_feature_rows(
    store: Store, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Build features for every place. Requires neither labels nor provider data."""
    return assembly.build_place_features(
        load_flattened_places(store, data_dir, as_of), load_url_cache(store, data_dir)
    )


def load_flattened_places(
    store: Store, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Load the current places and flatten their attributes, excluding coordinates."""
    return flatten_attributes(read_table(store.spark, data_dir, "places"), as_of)


def read_table_or_empty(store: Store, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty one if missing, since a new project may have no logs or caches."""
    table_exists = folders.exists(store.spark, get_table_path(data_dir, name))
    return (
        read_table(store.spark, data_dir, name)
        if table_exists
        else create_empty_table(store.spark, name)
    )


def _as_candidate(entry: Column) -> Column:
    null_id_fields = [
        F.lit(None).cast("string").alias(name) for name in ("legacy_id", "id")
    ]
    attribute_fields = [
        entry[name].alias(name) for name in ("name", "tel", "website", "distance")
    ]
    return F.struct(entry["poi_id"].alias("poi_id"), *null_id_fields, *attribute_fields)
