"""Experiments that vary the closure model's weights, features and training data, or train without provider labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import to_indicator
from shutterwatch.models.anomaly import AnomalyModel, compute_anomaly_threshold
from shutterwatch.models.closure import ClosureModel, ModelSpec, model_inputs
from shutterwatch.models.validation import Trial, run_trials
from shutterwatch.operators import history, metrics
from shutterwatch.operators.assembly import build_place_features, select_trusted_labels
from shutterwatch.operators.encoders import class_counts
from shutterwatch.operators.flatten import DEFAULT_AS_OF, flatten_attributes
from shutterwatch.operators.snapshots import CHANGE_COLUMNS
from shutterwatch.operators.splits import with_holdout
from shutterwatch.plans.geography import geo_clusters, place_density
from shutterwatch.plans.inputs import load_labels, load_feature_rows, load_training_rows
from shutterwatch.plans.training import get_holdout_scores, save_model
from shutterwatch.session import materialize, run_concurrently
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import create_empty_table, read_table

_NO_CLUSTER = -1
_COMPARISON_SCHEMA = """trained_on string, city string, n_train bigint, n_test bigint, n_closed bigint,
    precision double, recall double, f1 double, average_precision double"""


def positive_weight_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
    weights: Sequence[int] = (3, 5),
) -> DataFrame:
    """Compare weights for the closed class to measure the precision-recall trade-off."""
    training = load_training_rows(Store(spark, out_dir), data_dir, as_of)
    specs = {weight: replace(spec, positive_weight=float(weight)) for weight in weights}
    return _compare_on_one_split(training, specs, "positive_weight", spec.seed)


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Measure how much website liveness, category, geography, region and release deltas each contribute to the model."""
    training = load_training_rows(Store(spark, out_dir), data_dir, as_of)
    for extra_features in run_concurrently(
        spark,
        lambda job: job(spark, data_dir),
        [place_density, geo_clusters, _latest_deltas],
    ):
        training = training.join(extra_features, "id", "left")
    training = training.fillna({"cluster": _NO_CLUSTER})
    return _compare_on_one_split(
        training, ablation_variants(spec), "variant", spec.seed
    )


def ablation_variants(spec: ModelSpec) -> dict[str, ModelSpec]:
    """Return the model specs that :func:`feature_ablation` compares, keyed by variant name."""
    return {
        "standard": spec,
        "no_url_alive": _without_liveness(spec),
        "no_category": replace(spec, rated=()),
        "with_geography": replace(
            spec, numeric=(*spec.numeric, "neighbors"), rated=(*spec.rated, "cluster")
        ),
        "with_region": replace(spec, one_hot=("address_region", "address_country")),
        "with_release_deltas": replace(spec, numeric=(*spec.numeric, *CHANGE_COLUMNS)),
    }


def multi_city_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
    cities: Sequence[str] = ("sf", "nyc"),
) -> DataFrame:
    """Measure cross-city generalization: train on one city, add the next, then all, and evaluate in every city."""
    training = load_training_rows(Store(spark, out_dir), data_dir, as_of).select(
        model_inputs(spec, also=["city"])
    )
    dataset = materialize(
        with_holdout(materialize(training), strata=["city", "y"], seed=spec.seed)
    )
    train, test = _split_train_test(dataset)
    city_groups = [list(cities[:n_cities]) for n_cities in range(1, len(cities) + 1)]
    train_subsets = {
        "_".join(group): train.filter(F.col("city").isin(group))
        for group in city_groups
    } | {"all": train}

    trials = {}
    for name, train_subset in train_subsets.items():
        n_rows, n_closed = class_counts(train_subset).first()
        if 0 < n_closed < n_rows:
            trials[name] = Trial(
                spec,
                train_subset,
                test.withColumn("n_train", F.lit(n_rows).cast("long")),
            )
    if not trials:
        return spark.createDataFrame([], _COMPARISON_SCHEMA)
    results = metrics.evaluate(
        get_holdout_scores(run_trials(trials, "trained_on")),
        ["trained_on", "city", "n_train"],
    )
    return results.withColumnRenamed("n_rows", "n_test")


def open_place_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit an anomaly model on open places only and flag outliers among all places. No closed labels are needed."""
    store = Store(spark, out_dir)
    labels = select_trusted_labels(load_labels(store, data_dir)).select("id", "y")
    places = materialize(
        load_feature_rows(store, data_dir, as_of).join(labels, "id", "left")
    )
    is_open = F.col("y") == 0
    scored = materialize(
        AnomalyModel.fit(places.filter(is_open))
        .score(places)
        .select("id", "y", "anomaly_score")
    )
    return scored.withColumn(
        "flagged",
        F.col("anomaly_score") > compute_anomaly_threshold(scored.filter(is_open)),
    )


def train_on_removals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Train without provider labels, by predicting which places in the earliest release have since been removed."""
    store = Store(spark, out_dir)
    spec = _without_liveness(spec)
    earliest_release = flatten_attributes(
        history.filter_earliest_release(read_table(spark, data_dir, "place_history")),
        as_of,
    )
    features = build_place_features(
        earliest_release, create_empty_table(spark, "url_status")
    )
    labeled = history.with_removed_flag(features, read_table(spark, data_dir, "places"))
    labeled = labeled.withColumns(
        {"y": to_indicator(F.col("removed")), "weight": F.lit(1.0)}
    ).select(model_inputs(spec))
    dataset = materialize(with_holdout(materialize(labeled), seed=spec.seed))

    model = ClosureModel.fit(dataset.filter(F.col("split") == "train"), spec)
    save_model(store, model, "removal_model")
    scored = store.table("removal_scores").write(
        model.score(dataset).select("id", "y", "split", "p_closed")
    )
    store.report(removal_model_metrics=metrics.evaluate(get_holdout_scores(scored)))
    return scored.withColumnRenamed("p_closed", "p_removed")


def _latest_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    base = history.filter_latest_release(read_table(spark, data_dir, "place_history"))
    return history.field_deltas(read_table(spark, data_dir, "places"), base)


def _without_liveness(spec: ModelSpec) -> ModelSpec:
    return replace(
        spec, numeric=tuple(name for name in spec.numeric if name != "url_alive")
    )


def _split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def _compare_on_one_split(
    training: DataFrame,
    specs: Mapping[str | int, ModelSpec],
    trial_column: str,
    seed: int,
) -> DataFrame:
    dataset = materialize(training.select(model_inputs(*specs.values())))
    train, test = _split_train_test(materialize(with_holdout(dataset, seed=seed)))
    scored = run_trials(
        {key: Trial(spec, train, test) for key, spec in specs.items()}, trial_column
    )
    n_train = F.lit(train.count()).cast("long").alias("n_train")
    results = metrics.evaluate(get_holdout_scores(scored), [trial_column])
    return results.select(
        trial_column, n_train, F.col("n_rows").alias("n_test"), *metrics.METRICS
    )
