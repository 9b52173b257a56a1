"""End-to-end pipeline from a map release to a closure probability for each place in a city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models.closure import ClosureModel, ModelSpec
from shutterwatch.operators.assembly import (
    is_trusted,
    build_place_features,
    with_target,
)
from shutterwatch.operators.boxes import collect_city_names
from shutterwatch.operators.flatten import DEFAULT_AS_OF
from shutterwatch.operators.matching import label_from_searches, extract_match_keys
from shutterwatch.operators.splits import with_holdout
from shutterwatch.plans.inputs import load_captured_responses
from shutterwatch.plans.places import get_or_build_city_tables
from shutterwatch.plans.training import load_model, save_model
from shutterwatch.plans.websites import check_websites
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table

_MODEL_NAME = "city_closure_model"


def release_to_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Extract, flatten and label each city's places, check websites, then build features, train and score.

    Each stage persists its output and triggers upstream stages only if it has to run, so a rerun with
    the same ``out_dir`` resumes from the first incomplete stage. Use a new ``out_dir`` for each release.
    """
    store = Store(spark, out_dir)
    return store.table("predictions").read_or_write(
        lambda: _predict(store, data_dir, as_of, spec)
    )


def _predict(store: Store, data_dir: str, as_of: str, spec: ModelSpec) -> DataFrame:
    places = store.table("city_place_features").read_or_write(
        lambda: _assemble_dataset(store, data_dir, as_of)
    )
    training = store.table("city_training_set").read_or_write(
        lambda: with_holdout(
            with_target(places.filter(is_trusted())), seed=spec.seed
        ).drop("label", "match_status", "match_score")
    )
    if store.table(_MODEL_NAME).exists():
        model = load_model(store, _MODEL_NAME)
    else:
        model = ClosureModel.fit(training.filter(F.col("split") == "train"), spec)
        save_model(store, model, _MODEL_NAME)
    places_with_split = places.join(
        training.select("id", "weight", "split"), "id", "left"
    ).fillna({"split": "unlabeled"})
    scored = model.score(places_with_split)
    return scored.select(
        "id",
        "city",
        "label",
        "match_status",
        "url_alive",
        "weight",
        "split",
        "p_closed",
    )


def _assemble_dataset(store: Store, data_dir: str, as_of: str) -> DataFrame:
    """Return one row with the label and features of each place in any city.

    A place in multiple cities is assigned to the first one alphabetically.
    """
    boxes = read_table(store.spark, data_dir, "city_boxes")
    raw, processed = get_or_build_city_tables(
        store, read_table(store.spark, data_dir, "places"), boxes, as_of=as_of
    )

    def build_labels(cities: Sequence[str]) -> DataFrame:
        keys = extract_match_keys(raw.filter(F.col("city").isin(cities)), keep=["city"])
        return label_from_searches(
            keys, *load_captured_responses(store, data_dir), keep=["city"]
        )

    labels = store.table("city_labels", "city").ensure_parts(
        collect_city_names(boxes), build_labels
    )
    url_cache = check_websites(store.spark, data_dir, out_dir=store.root)
    label_columns = ("city", "label", "match_status", "match_score")
    deduplicated_labels = labels.groupBy(F.col("place_id").alias("id")).agg(
        F.min_by(F.struct(*label_columns), "city").alias("home")
    )
    # Use between: an equality would become a second join key, reshuffling the wide rows for the URL cache join on id.
    labeled_places = processed.join(deduplicated_labels, "id").filter(
        F.col("city").between(F.col("home.city"), F.col("home.city"))
    )
    return build_place_features(
        labeled_places.drop("city").select("*", "home.*"), url_cache, keep=label_columns
    )
