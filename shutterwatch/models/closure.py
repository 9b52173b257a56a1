"""The closure model: gradient-boosted trees on features that indicate a declining web presence."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models import vectors
from shutterwatch.models.boosting import BoostedTrees
from shutterwatch.operators.encoders import (
    MultiHotEncoding,
    OneHotEncoding,
    TargetEncoding,
    cross_fit_target_encode,
)
from shutterwatch.operators.splits import (
    NUM_FOLDS,
    SEED,
    downsample_stratified,
    with_folds,
)
from shutterwatch.session import materialize, run_concurrently
from shutterwatch.sources import folders

SOURCE_PREFIX = "src_"

NUMERIC_FEATURES = (
    "category_alt_count",
    "source_count",
    "website_count",
    "phone_count",
    "email_count",
    "social_count",
    "has_website",
    "has_phone",
    "has_email",
    "has_social",
    "has_brand",
    "has_address",
    "days_since_update",
    "contact_richness",
    "url_alive",
)

# The trees do not support missing values. This sentinel differs from every count and lies between
# dead (0) and alive (1), so a single split can group an unchecked website with either.
UNKNOWN = 0.5


@dataclass(frozen=True)
class ModelSpec:
    """Feature columns and boosting hyperparameters for the closure model.

    ``rated`` columns are target-encoded with their closure rate. ``min_child_weight`` is the minimum
    Hessian sum in a leaf, and ``l2_penalty`` shrinks leaf values towards zero.
    A pilot model trained on 90% of the rows selects the number of trees, up to ``max_trees``,
    that minimises validation loss on the other 10%, stopping early after at least ``patience`` trees
    without improvement. The main model trains on both sets. Above ``max_fit_rows``, the trees are
    fitted on a seeded, stratified sample of that size; the encoders are still fitted on all rows.
    """

    numeric: Sequence[str] = NUMERIC_FEATURES
    rated: Sequence[str] = ("category_primary",)
    one_hot: Sequence[str] = ()
    positive_weight: float = 3.0
    max_trees: int = 2000
    max_depth: int = 4
    learning_rate: float = 0.03
    min_child_weight: float = 5.0
    max_bins: int = 64
    patience: int = 50
    max_fit_rows: int = 5_000_000
    seed: int = SEED
    l2_penalty: float = 1.0


@dataclass(frozen=True)
class FeatureEncoders:
    """Fitted encoders that convert a row of the training or scoring table into a sparse vector."""

    numeric: Sequence[str]
    rates: Sequence[TargetEncoding]
    sources: MultiHotEncoding
    one_hot: OneHotEncoding | None

    @classmethod
    def fit(cls, df: DataFrame, spec: ModelSpec) -> FeatureEncoders:
        """Fit all encoders required by the spec."""
        return cls(
            spec.numeric,
            [TargetEncoding.fit(df, column) for column in spec.rated],
            MultiHotEncoding.fit(df, "source_datasets"),
            OneHotEncoding.fit(df, spec.one_hot) if spec.one_hot else None,
        )

    def numbers(self) -> Column:
        """Return the numeric and target-encoded features as an array, filling nulls with :data:`UNKNOWN`."""
        columns = (
            *self.numeric,
            *(f"{encoding.column}_rate" for encoding in self.rates),
        )
        return F.array(
            *[
                F.coalesce(F.col(column).cast("double"), F.lit(UNKNOWN))
                for column in columns
            ]
        )

    def transform(
        self, df: DataFrame, cross_fit: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize the ``features`` vector with the ``keep`` columns (all input columns by default)."""
        features_df = self.lay_out(df, cross_fit).select(
            *(keep or df.columns), "features"
        )
        return vectors.materialize_as_vectors(features_df, "features")

    def lay_out(self, df: DataFrame, cross_fit: bool = False) -> DataFrame:
        """Add ``features`` as a plain struct. With ``cross_fit``, use out-of-fold target encoding."""
        encoded_df = df
        for encoding in self.rates:
            output_col = f"{encoding.column}_rate"
            if cross_fit:
                encoded_df = cross_fit_target_encode(
                    encoded_df, encoding.column, output_col
                )
            else:
                encoded_df = encoding.transform(encoded_df, output_col)
        n_numeric = len(self.numeric) + len(self.rates)
        active = vectors.offset_indices(self.sources.positions(), n_numeric)
        size = n_numeric + len(self.sources.vocabulary)
        if self.one_hot:
            encoded_df = self.one_hot.transform(encoded_df, "one_hot")
            active = F.concat(active, vectors.offset_indices("one_hot", size))
            size = size + self.one_hot.width
        indices = F.concat(F.lit(list(range(n_numeric))), "active")
        values = F.concat(self.numbers(), F.array_repeat(F.lit(1.0), F.size("active")))
        features = vectors.sparse_vector_struct(size, indices, values).alias("features")
        return encoded_df.withColumn("active", active).select(*df.columns, features)

    def names(self) -> list[str]:
        """Return the feature name for each index of ``features``, repeating one-hot columns once per category."""
        names = [*self.numeric, *(encoding.column for encoding in self.rates)]
        names += [SOURCE_PREFIX + dataset for dataset in self.sources.vocabulary]
        if self.one_hot:
            widths = dict(self.one_hot.vocabulary.groupBy("field").count().collect())
            names += [
                column
                for column in self.one_hot.columns
                for _ in range(widths.get(column, 0))
            ]
        return names


@dataclass(frozen=True)
class ClosureModel:
    """Fitted boosted trees and their feature encoders."""

    spec: ModelSpec
    encoders: FeatureEncoders
    trees: BoostedTrees

    @classmethod
    def fit(cls, train_df: DataFrame, spec: ModelSpec = ModelSpec()) -> ClosureModel:
        """Fit on a DataFrame with ``id``, ``y``, ``weight`` and the spec's feature columns."""
        return cls.fit_dealt(
            assign_splits(train_df.select(model_inputs(spec)), spec.seed), spec
        )

    @classmethod
    def fit_dealt(cls, split_df: DataFrame, spec: ModelSpec) -> ClosureModel:
        """Fit on the output of :func:`assign_splits`, which can be reused across models with the same seed."""
        class_weight = F.when(F.col("y") == 1, spec.positive_weight).otherwise(1.0)
        df = split_df.select(*model_inputs(spec), "fold", "tenth").withColumn(
            "weight", F.col("weight") * class_weight
        )
        n_rows = df.count()
        if not n_rows:
            raise ValueError("There are no labelled places to train on")
        encoders = FeatureEncoders.fit(df, spec)
        encoded_df = encoders.transform(
            df, cross_fit=True, keep=("id", "y", "weight", "tenth")
        )
        train_df = downsample_stratified(
            encoded_df, spec.max_fit_rows, seed=spec.seed + 2
        )
        if n_rows > spec.max_fit_rows:
            train_df = materialize(train_df)
        is_validation = F.col("tenth") == train_df.agg(F.max("tenth")).first()[0]
        return cls(spec, encoders, BoostedTrees.fit(train_df, is_validation, spec))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_closed`` to a DataFrame with the model's features, without materializing intermediate results."""
        p_closed = self.trees.probability(F.col("features")).alias("p_closed")
        return self.encoders.lay_out(df).select(*df.columns, p_closed)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, sorted by descending share and then by name."""
        names, gains = self.encoders.names(), Counter()
        for name, gain in zip(names, self.trees.gains(len(names)), strict=True):
            gains[name] += gain
        total = gains.total()
        shares = {
            name: gain / total if total else 1 / len(gains)
            for name, gain in gains.items()
        }
        return dict(sorted(shares.items(), key=lambda item: (-item[1], item[0])))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees, encoders and feature names to a new directory."""
        encoders = self.encoders
        writers = {"trees.json": partial(self.trees.save, spark)}
        writers |= {
            f"rates/{encoding.column}": encoding.rates.write.parquet
            for encoding in encoders.rates
        }
        if encoders.one_hot:
            writers["one_hot"] = encoders.one_hot.vocabulary.write.parquet
        run_concurrently(spark, lambda name: writers[name](f"{folder}/{name}"), writers)
        metadata = {
            "spec": asdict(self.spec),
            "features": encoders.names(),
            "sources": encoders.sources.vocabulary,
            "overall_rates": {
                encoding.column: encoding.overall_rate for encoding in encoders.rates
            },
        }
        folders.write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ClosureModel:
        """Read a model written by :meth:`save`."""
        metadata = folders.read_json(spark, f"{folder}/model.json")
        spec = ModelSpec(**metadata["spec"])
        target_encodings = [
            TargetEncoding(
                column, spark.read.parquet(f"{folder}/rates/{column}"), overall_rate
            )
            for column, overall_rate in metadata["overall_rates"].items()
        ]
        one_hot = None
        if spec.one_hot:
            vocab_df = spark.read.parquet(f"{folder}/one_hot")
            one_hot = OneHotEncoding(spec.one_hot, vocab_df, vocab_df.count())
        sources = MultiHotEncoding("source_datasets", metadata["sources"])
        trees = BoostedTrees.load(spark, f"{folder}/trees.json")
        return cls(
            spec,
            FeatureEncoders(spec.numeric, target_encodings, sources, one_hot),
            trees,
        )


def model_inputs(*specs: ModelSpec, also: Sequence[str] = ()) -> list[str]:
    """Return the columns in ``also`` and the training columns required by ``specs``, deduplicated."""
    features = [
        column
        for spec in specs
        for column in (*spec.numeric, *spec.rated, *spec.one_hot)
    ]
    return list(
        dict.fromkeys([*also, "id", "y", "weight", "source_datasets", *features])
    )


def assign_splits(train_df: DataFrame, seed: int) -> DataFrame:
    """Add ``fold`` for target encoding and ``tenth`` for the pilot model's validation split, then materialize."""
    folds_df = with_folds(train_df, folds=2 * NUM_FOLDS, seed=seed + 1)
    return materialize(
        folds_df.withColumns(
            {"tenth": F.col("fold"), "fold": F.col("fold") % NUM_FOLDS}
        )
    )
