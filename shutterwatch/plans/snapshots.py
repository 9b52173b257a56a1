"""Jobs that process the labelled export of snapshot pairs: a current and an earlier snapshot of each place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models import snapshot as models
from shutterwatch.operators import metrics, snapshots
from shutterwatch.operators.counts import value_counts
from shutterwatch.operators.encoders import (
    CharTfidfEncoding,
    OneHotEncoding,
    UnitVarianceScaling,
)
from shutterwatch.operators.ranking import rank_all
from shutterwatch.operators.snapshots import CHANGE_COLUMNS, snapshot_features
from shutterwatch.operators.splits import SEED, with_holdout
from shutterwatch.session import materialize, create_local_dataframe
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import get_table_path

EXPORT_MODEL = "text_and_change_model"


def snapshot_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    include_base: bool = True,
    include_changes: bool = True,
    postcode_length: int = 3,
) -> DataFrame:
    """Extract 21 features from each snapshot in a pair, plus 24 change features that compare the two."""
    return snapshot_features(
        _read_pairs(spark, data_dir), include_base, include_changes, postcode_length
    )


def snapshot_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 21 features from the current snapshot only."""
    return snapshot_feature_table(spark, data_dir, include_base=False).drop(
        "id", "base_id", "label"
    )


def snapshot_json_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON columns to report values that lenient parsing silently drops."""
    return snapshots.profile_json_shapes(_read_pairs(spark, data_dir))


def extract_json_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, brand and first contact of each type. Names may be language maps; contacts may be objects."""
    return snapshots.display_fields(_read_pairs(spark, data_dir))


def snapshot_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot labels and compute balanced weights for the two classes."""
    return models.class_weights(_read_pairs(spark, data_dir))


def snapshot_one_hot(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode country, region and category using a vocabulary fitted on the labelled pairs."""
    features = snapshot_feature_table(spark, data_dir, include_base=False)
    df = materialize(features.select("pair_id", "label", *models.FOREST_CATEGORIES))
    encoder = OneHotEncoding.fit(
        df.filter(models.has_binary_label()), models.FOREST_CATEGORIES
    )
    Store(spark, out_dir).table("one_hot_vocabulary").add(encoder.vocabulary)
    return encoder.transform(df, "active").select(
        "pair_id", F.lit(encoder.width).alias("width"), "active"
    )


def snapshot_char_tfidf(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for the character 3- to 5-grams of names and categories."""
    features = snapshot_feature_table(spark, data_dir, include_base=False)
    df = materialize(features.select("pair_id", *models.TEXT_FIELDS.values()))
    encoder, weights = CharTfidfEncoding.fit_and_weigh(df, models.TEXT_FIELDS)
    Store(spark, out_dir).table("gram_vocabulary").add(encoder.vocabulary)
    return weights


def scale_snapshot_deltas(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Scale the 24 change features to unit variance without centring them."""
    df = materialize(
        snapshot_feature_table(spark, data_dir).select("pair_id", *CHANGE_COLUMNS)
    )
    scaler = UnitVarianceScaling.fit(df, CHANGE_COLUMNS)
    divisors = create_local_dataframe(
        spark, list(scaler.divisors.items()), "feature string, divisor double"
    )
    Store(spark, out_dir).table("change_divisors").add(divisors)
    return df.select("pair_id", *scaler.scaled())


def train_snapshot_logistic(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and evaluate a logistic regression on name and category text and the changes between snapshots."""
    examples = _split_examples(
        spark, data_dir, models.SnapshotEncoders.for_logistic, seed
    )
    model = models.SnapshotLogistic.fit(examples.filter(F.col("split") == "train"))
    return _store_and_report(Store(spark, out_dir), "logistic", model.score(examples))


def train_snapshot_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trees: int = models.FOREST_TREES,
    max_fit_rows: int = models.MAX_FOREST_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Train and evaluate a random forest on category, location and the changes between snapshots.

    The forest is fitted on a stratified sample of at most ``max_fit_rows`` training rows; every row is scored.
    """
    examples = _split_examples(
        spark, data_dir, models.SnapshotEncoders.for_forest, seed
    )
    train = examples.filter(F.col("split") == "train")
    model = models.SnapshotForest.fit(
        train, trees, max_fit_rows=max_fit_rows, seed=seed
    )
    return _store_and_report(Store(spark, out_dir), "forest", model.score(examples))


def score_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    export: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score every row of an export with the saved text-and-change model; ``pair_id`` is not required.

    ``export`` is a Parquet table with any subset of the snapshot columns, as JSON strings or nested types. It defaults
    to ``snapshot_pairs`` without ``pair_id``. If ``retrain`` is false, the latest model saved in ``out_dir`` is used.
    """
    store = Store(spark, out_dir)
    if retrain:
        labeled = snapshot_feature_table(spark, data_dir).filter(
            models.has_binary_label()
        )
        model = models.TextAndChangeModel.fit(
            materialize(labeled.select("pair_id", "label", *models.MODEL_INPUTS))
        )
        with store.table(EXPORT_MODEL).new_version() as model_dir:
            model.save(spark, model_dir)
    raw_export = spark.read.parquet(
        export or get_table_path(data_dir, "snapshot_pairs")
    ).drop("pair_id")
    if not export:
        raw_export = store.table("snapshot_export").write(raw_export)

    n_changes = F.size(F.array_remove(F.array(*CHANGE_COLUMNS), 0.0)).alias("n_changes")
    features = snapshot_features(snapshots.conform_export(raw_export))
    df = materialize(
        features.select(
            "pair_id", "id", "base_id", "label", *models.MODEL_INPUTS, n_changes
        )
    )
    extra_columns = ["name_primary", "category_primary", "n_changes"]
    model = models.TextAndChangeModel.load(
        spark, store.table(EXPORT_MODEL).newest_folder()
    )
    scored = model.score(df, ["id", "base_id", *extra_columns]).select(
        "id", "base_id", "label", *extra_columns, "p_closed"
    )
    return store.table("export_scores").write(
        scored.withColumn("predicted", metrics.predicted(F.col("p_closed")))
    )


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``snapshot_pairs``, the only table with no declared schema, since columns and types vary by export.

    If ``pair_id`` is missing, it is assigned deterministically by ranking rows on a hash of their values.
    """
    raw_export = spark.read.parquet(get_table_path(data_dir, "snapshot_pairs"))
    pairs = snapshots.conform_export(raw_export)
    return (
        pairs
        if "pair_id" in raw_export.columns
        else rank_all(pairs, [F.xxhash64(*pairs.columns)], "pair_id")[0]
    )


def _split_examples(
    spark: SparkSession,
    data_dir: str,
    fit_encoders: Callable[[DataFrame], models.SnapshotEncoders],
    seed: int,
) -> DataFrame:
    """Assign each labelled pair a train/test ``split`` and encode it. Encoders are fitted on the train split only."""
    labeled = snapshot_feature_table(spark, data_dir).filter(models.has_binary_label())
    inputs = labeled.select("pair_id", "label", *models.MODEL_INPUTS)
    df = materialize(with_holdout(inputs, "pair_id", ["label"], seed=seed))
    encoders = fit_encoders(df.filter(F.col("split") == "train"))
    return encoders.transform(df, keep=["split"])


def _store_and_report(store: Store, name: str, scored: DataFrame) -> DataFrame:
    predicted = metrics.predicted(F.col("p_closed")).alias("predicted")
    scored = store.table(f"{name}_scores").write(
        scored.select("pair_id", "label", "split", "p_closed", predicted)
    )
    test = scored.filter(F.col("split") == "test").selectExpr(
        "label AS y", "p_closed AS score"
    )
    reports = {
        f"{name}_sizes": value_counts(scored, "split"),
        f"{name}_classes": metrics.classification_report(test),
    }
    store.report(**reports)
    return scored
