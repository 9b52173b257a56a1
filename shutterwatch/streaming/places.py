"""Streaming jobs that label, score or catalogue places as their files arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models.closure import ModelSpec
from shutterwatch.operators.assembly import FEATURE_COLUMNS, build_place_features
from shutterwatch.operators.flatten import DEFAULT_AS_OF, flatten_attributes
from shutterwatch.operators.history import get_last_known_records
from shutterwatch.operators.matching import label_from_searches, extract_match_keys
from shutterwatch.plans.inputs import load_captured_responses, load_url_cache
from shutterwatch.plans.scoring import fit_on_all_labels, with_status
from shutterwatch.plans.training import load_model, save_model
from shutterwatch.sources.store import Store
from shutterwatch.streaming.arrivals import FileStream, rebind_to_store_session

STREAM_MODEL = "stream_closure_model"


def stream_label_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Label places as their files arrive, deduplicating by place id so that each is labelled once."""
    store = Store(spark, out_dir)
    table = store.table("streamed_labels")
    responses = load_captured_responses(store, data_dir)

    def extract_unique_match_keys(places_df: DataFrame) -> DataFrame:
        return extract_match_keys(places_df).dropDuplicates(["place_id"])

    def label_batch(match_keys_df: DataFrame, batch_id: int) -> None:
        table.add_batch(
            label_from_searches(
                rebind_to_store_session(match_keys_df, store), *responses
            ),
            batch_id,
        )

    FileStream(store, "labels", "places", extract_unique_match_keys, label_batch).run(
        data_dir, inbox
    )
    return table.read_all()


def stream_score_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Score places as their files arrive, using a model that is fitted and saved before the stream first starts."""
    store = Store(spark, out_dir)
    if not store.table(STREAM_MODEL).exists():
        save_model(store, fit_on_all_labels(store, data_dir, as_of, spec), STREAM_MODEL)
    model = load_model(store, STREAM_MODEL)
    url_cache_df = load_url_cache(store, data_dir)
    table = store.table("streamed_scores")

    def flatten_and_deduplicate(places_df: DataFrame) -> DataFrame:
        flat_df = flatten_attributes(places_df, as_of)
        return flat_df.select(
            "id", *[name for name in flat_df.columns if name in FEATURE_COLUMNS]
        ).dropDuplicates(["id"])

    def score_batch(places_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(
            build_place_features(
                rebind_to_store_session(places_df, store), url_cache_df
            )
        )
        table.add_batch(with_status(scored_df.select("id", "p_closed")), batch_id)

    FileStream(store, "scores", "places", flatten_and_deduplicate, score_batch).run(
        data_dir, inbox
    )
    return table.read_all()


def stream_release_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain a catalogue of every place ever seen, and flag those missing from the latest release.

    The ``removed`` flag is computed at read time, so a new release does not rewrite rows for places it omits.
    """
    store = Store(spark, out_dir)
    table = store.table("release_catalog")

    def build_catalog(history_df: DataFrame) -> DataFrame:
        versions_df = history_df.selectExpr(
            "id", "release", "names.primary AS name", "categories.primary AS category"
        )
        return get_last_known_records(
            versions_df.dropDuplicates(["id", "release"]),
            F.col("name"),
            F.col("category"),
        )

    upsert = partial(table.add_batch, keys=["id"])
    FileStream(store, "release_catalog", "place_history", build_catalog, upsert).run(
        data_dir, inbox
    )
    latest_release = table.read_all().agg(F.max("last_release")).scalar()
    return table.read_upserted(["id"]).withColumn(
        "removed", F.col("last_release") < latest_release
    )
