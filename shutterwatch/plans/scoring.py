"""Jobs that apply the closure model to places that have no trusted label."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models.closure import ClosureModel, ModelSpec, model_inputs
from shutterwatch.operators.counts import value_counts
from shutterwatch.operators.flatten import DEFAULT_AS_OF
from shutterwatch.operators.metrics import DECISION_THRESHOLD
from shutterwatch.operators.ranking import rank_all
from shutterwatch.plans.inputs import (
    load_feature_rows,
    load_scoring_rows,
    load_training_rows,
)
from shutterwatch.plans.training import load_model, save_model
from shutterwatch.plans.training_data import store_scoring_set
from shutterwatch.session import materialize
from shutterwatch.sources.store import Store

# Assign a pseudo-label only when p_closed is strictly below the open threshold or strictly above the closed one.
CONFIDENT_OPEN_THRESHOLD = 0.10
CONFIDENT_CLOSED_THRESHOLD = 0.80

_QUANTILE_ERROR = 0.001


def score_all_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
    retrain: bool = True,
) -> DataFrame:
    """Predict a closure probability for every place using only its metadata.

    If ``retrain`` is false, the latest model saved in ``out_dir`` is used and no labels are read.
    """
    store = Store(spark, out_dir)
    if retrain:
        save_model(store, fit_on_all_labels(store, data_dir, as_of, spec))
    scored = with_status(
        load_model(store).score(load_feature_rows(store, data_dir, as_of))
    )
    columns = ["id", "category_primary", "days_since_update", "p_closed", "status"]
    return store.table("scored_places").write(scored.select(*columns))


def pseudo_label_places(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Score the places that the provider could not label, and turn confident predictions into pseudo-labels."""
    store = Store(spark, out_dir)
    training = load_training_rows(store, data_dir, as_of)
    scoring = load_scoring_rows(store, data_dir, as_of)
    # Both sets use the same features, so a single query plan lets them share the scan, flatten and shuffle of places.
    combined = materialize(training.unionByName(scoring, allowMissingColumns=True))
    model = ClosureModel.fit(combined.filter(F.isnotnull("y")), spec)
    p_closed = F.col("p_closed")
    label = F.when(p_closed < CONFIDENT_OPEN_THRESHOLD, "open").when(
        p_closed > CONFIDENT_CLOSED_THRESHOLD, "closed"
    )
    scored = model.score(
        store_scoring_set(store, combined.filter(F.isnull("y")).select(scoring.columns))
    )
    pseudo_labels = scored.select(
        "id", "city", "days_since_update", p_closed, label.alias("pseudo_label")
    )
    pseudo_labels = store.table("pseudo_labels").write(pseudo_labels)
    store.report(
        pseudo_label_counts=value_counts(
            pseudo_labels.fillna({"pseudo_label": "undecided"}), "pseudo_label"
        )
    )
    return pseudo_labels


def active_learning_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
    percent: float = 1.0,
) -> DataFrame:
    """Queue the most uncertain ``percent`` of unlabelled places for labelling (uncertainty sampling)."""
    store = Store(spark, out_dir)
    training = materialize(
        load_training_rows(store, data_dir, as_of).select(model_inputs(spec))
    )
    unlabeled = load_feature_rows(store, data_dir, as_of).join(
        training, "id", "left_anti"
    )
    uncertainty_gap = F.abs(F.col("p_closed") - DECISION_THRESHOLD).alias(
        "uncertainty_gap"
    )
    scored = ClosureModel.fit(training, spec).score(unlabeled)
    pool = store.table("pool_scores").write(
        scored.select("id", "p_closed", uncertainty_gap)
    )
    return store.table("active_learning_queue").write(
        select_most_uncertain(pool, percent)
    )


def select_most_uncertain(pool: DataFrame, percent: float) -> DataFrame:
    """Return the first ``percent`` of the pool (rounded up), ranked by ascending ``uncertainty_gap`` and then ``id``.

    The queue grows with the pool, so it uses distributed ranking rather than a single-partition limit.
    An approximate quantile gives an upper bound on the queue's gaps, so rows above it are filtered out before sorting.
    """
    pool_size = pool.count()
    queue_size = math.ceil(pool_size * percent / 100)
    cutoff_quantile = min(queue_size / max(pool_size, 1) + 2 * _QUANTILE_ERROR, 1.0)
    max_gap = max(
        pool.approxQuantile("uncertainty_gap", [cutoff_quantile], _QUANTILE_ERROR),
        default=0.0,
    )
    ranked, _ = rank_all(
        pool.filter(F.col("uncertainty_gap") <= max_gap),
        ["uncertainty_gap", "id"],
        "queue_rank",
    )
    queue = ranked.filter(F.col("queue_rank") <= queue_size)
    return queue.select(
        "queue_rank", *pool.columns, F.lit(pool_size).cast("long").alias("pool_size")
    )


def fit_on_all_labels(
    store: Store, data_dir: str, as_of: str, spec: ModelSpec
) -> ClosureModel:
    """Fit the closure model on the full training table."""
    return ClosureModel.fit(
        materialize(
            load_training_rows(store, data_dir, as_of).select(model_inputs(spec))
        ),
        spec,
    )


def with_status(scored: DataFrame) -> DataFrame:
    """Add the predicted ``status`` column (open or closed)."""
    return scored.withColumn(
        "status",
        F.when(F.col("p_closed") >= DECISION_THRESHOLD, "closed").otherwise("open"),
    )
