"""Jobs that assemble, encode and split the labelled places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models.closure import SOURCE_PREFIX
from shutterwatch.operators import assembly
from shutterwatch.operators.counts import value_counts
from shutterwatch.operators.encoders import (
    MultiHotEncoding,
    TargetEncoding,
    class_counts,
    cross_fit_target_encode,
)
from shutterwatch.operators.flatten import DEFAULT_AS_OF
from shutterwatch.operators.splits import (
    NUM_FOLDS,
    SEED,
    TEST_FRACTION,
    with_folds,
    with_holdout,
)
from shutterwatch.plans.inputs import (
    load_labels,
    load_flattened_places,
    load_labeled_places,
    load_scoring_rows,
    load_training_rows,
)
from shutterwatch.session import materialize
from shutterwatch.sources.store import Store

_BASIC_SIGNAL_COLUMNS = (
    "has_website",
    "has_phone",
    "has_email",
    "has_social",
    "has_brand",
    "has_address",
    "contact_richness",
)


def assemble_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Join places, trusted labels and website status into a weighted training set, excluding columns that leak the label."""
    store = Store(spark, out_dir)
    return store_training_set(store, load_training_rows(store, data_dir, as_of))


def store_training_set(store: Store, df: DataFrame) -> DataFrame:
    """Write the training set and report its row counts by city and by class."""
    training_df = store.table("training_set").write(df)
    store.report(
        rows_per_city=value_counts(training_df, "city"),
        rows_per_class=value_counts(training_df, "y"),
    )
    return training_df


def assemble_scoring_set(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the scoring set: places the provider could not label open or closed, with the training features."""
    store = Store(spark, out_dir)
    return store_scoring_set(store, load_scoring_rows(store, data_dir, as_of))


def store_scoring_set(store: Store, df: DataFrame) -> DataFrame:
    """Write the scoring set to the store."""
    return store.table("scoring_set").write(df)


def source_multi_hot(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode the source datasets of each training place."""
    store = Store(spark, out_dir)
    labeled_df = load_labeled_places(store, data_dir)
    encoding = MultiHotEncoding.fit(labeled_df, "source_datasets")
    vocabulary_df = spark.range(1).select(
        F.posexplode(encoding.values()).alias("position", "dataset")
    )
    store.table("source_vocabulary").add(vocabulary_df)
    return labeled_df.select(
        "id",
        encoding.flags().alias("flags"),
        encoding.present(SOURCE_PREFIX).alias("features"),
    )


def category_target_encoding(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Target-encode each category as its closure rate, smoothed towards the overall rate."""
    store = Store(spark, out_dir)
    places_df = load_flattened_places(store, data_dir).join(
        assembly.select_trusted_labels(load_labels(store, data_dir)), "id", "left"
    )
    encoding = TargetEncoding.fit(places_df, "category_primary")
    rates_df = encoding.rates.withColumn(
        "overall_rate", F.lit(encoding.overall_rate).cast("double")
    )
    return store.table("category_rates").write(rates_df).drop("overall_rate")


def category_cross_fit_encoding(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Target-encode each training row's category out of fold to prevent label leakage."""
    labeled_df = load_labeled_places(Store(spark, out_dir), data_dir).select(
        "id", "category_primary", "y"
    )
    return cross_fit_target_encode(
        materialize(with_folds(labeled_df, seed=seed)), "category_primary", "encoded"
    )


def stratified_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the labelled places into train and test sets with exact class proportions."""
    labeled_df = load_labeled_places(Store(spark, out_dir), data_dir).select(
        "id", "city", "y"
    )
    return with_holdout(labeled_df, test_share=test_share, seed=seed)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign the labelled places to folds, stratified by class."""
    labeled_df = load_labeled_places(Store(spark, out_dir), data_dir).select(
        "id", "city", "y"
    )
    return with_folds(labeled_df, folds=folds, seed=seed)


def closure_signal_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the closure rate by staleness, contact completeness and website liveness."""
    days_since_update = F.col("days_since_update")
    derived_columns = {
        "url_alive": F.coalesce(F.col("url_alive").cast("int"), F.lit(-1)),
        "stale_years": F.when(days_since_update < 0, -1)
        .otherwise(F.floor(days_since_update / 365))
        .cast("int"),
    }
    training_df = load_training_rows(
        Store(spark, out_dir), data_dir, as_of
    ).withColumns(derived_columns)
    signals_df = training_df.unpivot(
        "y", [*_BASIC_SIGNAL_COLUMNS, *derived_columns], "signal", "value"
    )
    return class_counts(signals_df, "signal", "value").withColumn(
        "closure_rate", F.expr("n_closed / n_rows")
    )
