"""Jobs that train and validate the closure model, and use it to remove noisy labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import ratio_or_zero
from shutterwatch.models.closure import ClosureModel, ModelSpec, model_inputs
from shutterwatch.models.validation import flag_noisy_labels, out_of_fold_scores
from shutterwatch.operators import metrics
from shutterwatch.operators.flatten import DEFAULT_AS_OF
from shutterwatch.operators.splits import with_holdout
from shutterwatch.plans.inputs import load_training_rows
from shutterwatch.session import materialize, run_concurrently, create_local_dataframe
from shutterwatch.sources.store import Store

CLOSURE_MODEL = "closure_model"
TOP_FEATURES = 15


def train_closure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Train the closure model on a stratified 80% split, save it and score all labelled places."""
    store = Store(spark, out_dir)
    scored = _score_holdout(
        store, _build_model_input(store, data_dir, as_of, spec), spec
    )
    return scored.withColumn("predicted", metrics.predicted(F.col("p_closed")))


def cross_validate_closure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Run stratified 5-fold cross-validation on the closure model and return the out-of-fold predictions."""
    store = Store(spark, out_dir)
    scored = out_of_fold_scores(_build_model_input(store, data_dir, as_of, spec), spec)
    _report_fold_metrics(store, "cv", scored)
    return scored.select(
        "id",
        "city",
        "y",
        "fold",
        "p_closed",
        metrics.predicted(F.col("p_closed")).alias("predicted"),
    )


def clean_open_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
    cut: float = metrics.SUSPICION_THRESHOLD,
    out_of_fold: bool = False,
) -> DataFrame:
    """Drop rows labelled open that the model confidently predicts as closed, and write the cleaned training table."""
    store = Store(spark, out_dir)
    flagged = flag_noisy_labels(
        materialize(load_training_rows(store, data_dir, as_of)), spec, cut, out_of_fold
    )
    _store_cleaned_training_set(store, flagged)
    return flagged.select("id", "city", "y", "weight", "p_closed", "kept")


def closure_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Return the closure model's top 15 features by importance."""
    df = with_holdout(
        _build_model_input(Store(spark, out_dir), data_dir, as_of, spec), seed=spec.seed
    )
    return _get_top_features(
        spark, ClosureModel.fit(df.filter(F.col("split") == "train"), spec)
    )


def closure_training_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Run cross-validation, holdout evaluation, and a second cross-validation with noisy open labels removed.

    Returns one row of metrics per stage; the detailed reports and the cleaned table are written to the store.
    """
    store = Store(spark, out_dir)
    training = materialize(load_training_rows(store, data_dir, as_of))
    input_columns = model_inputs(spec, also=["city"])

    def run_stage(stage: str) -> DataFrame:
        if stage == "holdout":
            summary = metrics.evaluate(
                get_holdout_scores(
                    _score_holdout(store, training.select(input_columns), spec)
                )
            )
            summary = summary.withColumns(
                {f"{name}_std": F.lit(None).cast("double") for name in metrics.METRICS}
            )
        else:
            df = (
                training
                if stage == "cv"
                else _store_cleaned_training_set(
                    store, flag_noisy_labels(training, spec)
                )
            )
            summary = _report_fold_metrics(
                store, stage, out_of_fold_scores(df.select(input_columns), spec)
            ).agg(
                *[F.sum(name).alias(name) for name in ("n_rows", "n_closed")],
                *[F.avg(name).alias(name) for name in metrics.METRICS],
                *[F.stddev_pop(name).alias(f"{name}_std") for name in metrics.METRICS],
            )
        return summary.select(F.lit(stage).alias("stage"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, run_stage, ["cv", "holdout", "cleaned_cv"]),
    )


def save_model(store: Store, model: ClosureModel, name: str = CLOSURE_MODEL) -> None:
    """Save the model to the store as a new version under ``name``."""
    with store.table(name).new_version() as model_dir:
        model.save(store.spark, model_dir)


def load_model(store: Store, name: str = CLOSURE_MODEL) -> ClosureModel:
    """Load the latest model version saved under ``name``."""
    return ClosureModel.load(store.spark, store.table(name).newest_folder())


def get_holdout_scores(scored: DataFrame) -> DataFrame:
    """Return the test split with ``p_closed`` renamed to ``score``, as the metric functions expect."""
    return scored.filter(F.col("split") == "test").withColumnRenamed(
        "p_closed", "score"
    )


def _build_model_input(
    store: Store, data_dir: str, as_of: str, spec: ModelSpec
) -> DataFrame:
    """Select the columns needed for training and reports, materialized because splitting reads its input twice."""
    return materialize(
        load_training_rows(store, data_dir, as_of).select(
            model_inputs(spec, also=["city"])
        )
    )


def _score_holdout(store: Store, training: DataFrame, spec: ModelSpec) -> DataFrame:
    df = materialize(with_holdout(training, seed=spec.seed))
    model = ClosureModel.fit(df.filter(F.col("split") == "train"), spec)
    save_model(store, model)
    scores = model.score(df).select("id", "city", "y", "weight", "split", "p_closed")
    scored = store.table("holdout_scores").write(scores)
    test = get_holdout_scores(scored)
    store.report(
        top_features=_get_top_features(store.spark, model),
        holdout_thresholds=metrics.threshold_sweep(test),
        holdout_classes=metrics.classification_report(test),
        holdout_cities=metrics.group_report(test, ["city"]),
    )
    return scored


def _report_fold_metrics(store: Store, stage: str, scored: DataFrame) -> DataFrame:
    fold_metrics = materialize(
        metrics.evaluate(scored.withColumnRenamed("p_closed", "score"), ["fold"])
    )
    store.report(
        **{
            f"{stage}_folds": fold_metrics,
            f"{stage}_summary": metrics.fold_summary(fold_metrics),
        }
    )
    return fold_metrics


def _store_cleaned_training_set(store: Store, flagged: DataFrame) -> DataFrame:
    n_open = F.count_if(F.col("y") == 0)
    n_removed = F.count_if(~F.col("kept"))
    removed_share = ratio_or_zero(n_removed, n_open).alias("removed_share")
    store.report(
        label_cleaning=flagged.agg(
            n_open.alias("n_open"), n_removed.alias("n_removed"), removed_share
        )
    )
    return store.table("cleaned_training_set").write(
        flagged.filter("kept").drop("p_closed", "kept")
    )


def _get_top_features(spark: SparkSession, model: ClosureModel) -> DataFrame:
    top_features = list(model.importances().items())[:TOP_FEATURES]
    rows = [
        (rank, feature, importance)
        for rank, (feature, importance) in enumerate(top_features, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "importance_rank int, feature string, importance double"
    )
