"""Classifiers that predict closure from how a place changed between two snapshots.

:class:`SnapshotEncoders` converts rows of the snapshot feature table into examples with
``pair_id``, ``label`` and a ``features`` vector. The classifiers train on and score these examples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.models.vectors import (
    materialize_as_vectors,
    positive_probability,
    offset_indices,
    solver_partition_count,
    sparse_vector_struct,
)
from shutterwatch.operators.counts import value_counts, with_share
from shutterwatch.operators.encoders import (
    CharTfidfEncoding,
    OneHotEncoding,
    UnitVarianceScaling,
)
from shutterwatch.operators.snapshots import CHANGE_COLUMNS
from shutterwatch.operators.splits import SEED, downsample_stratified
from shutterwatch.session import materialize, run_concurrently
from shutterwatch.sources import folders

TEXT_FIELDS = {"name": "name_primary", "category": "category_primary"}
LOGISTIC_CATEGORIES = ("country", "region")
FOREST_CATEGORIES = ("country", "region", "category_primary")
MODEL_INPUTS = ("name_primary", *FOREST_CATEGORIES, *CHANGE_COLUMNS)

FOREST_TREES = 500
# The maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30
# The size of deep trees scales with the training set, and the forest must fit in one process's memory.
MAX_FOREST_ROWS = 50_000

_N_SUBFORESTS = 8


def has_binary_label() -> Column:
    """Return whether a snapshot pair is labelled open (0) or closed (1)."""
    return F.col("label").isin(0, 1)


def class_weights(pairs_df: DataFrame) -> DataFrame:
    """Return the row count and share per label, with a balanced ``class_weight`` for labels 0 and 1."""
    counts_df = value_counts(pairs_df, "label")
    mean_class_size = counts_df.filter(has_binary_label()).agg(F.avg("n_rows")).scalar()
    return with_share(counts_df, []).withColumn(
        "class_weight", F.when(has_binary_label(), mean_class_size / F.col("n_rows"))
    )


@dataclass(frozen=True)
class SnapshotEncoders:
    """Encoders that assemble change features, one-hot columns and optional text n-grams into a sparse vector."""

    one_hot: OneHotEncoding
    scaling: UnitVarianceScaling | None = None
    text: CharTfidfEncoding | None = None

    @classmethod
    def for_logistic(cls, train_df: DataFrame) -> SnapshotEncoders:
        """Fit one-hot encoding on country and region, scaling on change features, and TF-IDF on name and category."""
        fit_fns = [
            partial(OneHotEncoding.fit, columns=LOGISTIC_CATEGORIES),
            partial(UnitVarianceScaling.fit, columns=CHANGE_COLUMNS),
            partial(CharTfidfEncoding.fit, fields=TEXT_FIELDS),
        ]
        return cls(
            *run_concurrently(
                train_df.sparkSession, lambda fit_fn: fit_fn(train_df), fit_fns
            )
        )

    @classmethod
    def for_forest(cls, train_df: DataFrame) -> SnapshotEncoders:
        """Fit one-hot encoding on country, region and category, leaving the change features unscaled."""
        return cls(OneHotEncoding.fit(train_df, FOREST_CATEGORIES))

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode the rows and materialize ``pair_id``, ``label``, the ``keep`` columns and ``features``."""
        encoded_df = self.one_hot.transform(df, "active")
        size = len(CHANGE_COLUMNS)
        changes = F.array(*(self.scaling.scaled() if self.scaling else CHANGE_COLUMNS))
        indices = [
            F.sequence(F.lit(0), F.lit(size - 1)),
            offset_indices("active", size),
        ]
        values = [changes, F.array_repeat(F.lit(1.0), F.size("active"))]
        size += self.one_hot.width
        if self.text:
            encoded_df = self.text.transform(encoded_df, "grams")
            indices.append(offset_indices("grams.position", size))
            values.append(F.col("grams.weight"))
            size += self.text.width
        features = sparse_vector_struct(
            size, F.concat(*indices), F.concat(*values)
        ).alias("features")
        return materialize_as_vectors(
            encoded_df.select("pair_id", "label", *keep, features), "features"
        )


@dataclass(frozen=True)
class SnapshotLogistic:
    """Logistic regression with an L2 penalty and balanced class weights."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        inverse_penalty: float = 1.0,
        max_iterations: int = 2000,
        tolerance: float = 1e-4,
    ) -> SnapshotLogistic:
        """Fit the model. ``inverse_penalty`` is the usual C, which scales the summed loss; MLlib uses the mean loss."""
        weighted_df, n_rows = _with_balanced_weights(train_df)
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1 / (inverse_penalty * n_rows),
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        )
        return cls(regression.fit(weighted_df))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted closure probability as ``p_closed``."""
        return self.regression.transform(df).select(
            *df.columns, positive_probability().alias("p_closed")
        )


@dataclass(frozen=True)
class TextAndChangeModel:
    """A logistic regression and its encoders, which can be saved to score later exports."""

    encoders: SnapshotEncoders
    classifier: SnapshotLogistic

    @classmethod
    def fit(cls, train_df: DataFrame) -> TextAndChangeModel:
        """Fit on labelled rows of the snapshot feature table."""
        encoders = SnapshotEncoders.for_logistic(train_df)
        return cls(encoders, SnapshotLogistic.fit(encoders.transform(train_df)))

    def score(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score snapshot feature rows, returning ``pair_id``, ``label``, the ``keep`` columns and ``p_closed``."""
        return self.classifier.score(self.encoders.transform(df, keep)).drop("features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the coefficients, vocabularies and scaling divisors to a new directory."""
        writers = {
            "regression": self.classifier.regression.save,
            "one_hot": self.encoders.one_hot.vocabulary.write.parquet,
            "grams": self.encoders.text.vocabulary.write.parquet,
        }
        run_concurrently(spark, lambda name: writers[name](f"{folder}/{name}"), writers)
        folders.write_json(
            spark, f"{folder}/divisors.json", self.encoders.scaling.divisors
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextAndChangeModel:
        """Read a model written by :meth:`save`."""
        one_hot_vocab_df, ngram_vocab_df = (
            spark.read.parquet(f"{folder}/{name}") for name in ("one_hot", "grams")
        )
        encoders = SnapshotEncoders(
            OneHotEncoding(
                LOGISTIC_CATEGORIES, one_hot_vocab_df, one_hot_vocab_df.count()
            ),
            UnitVarianceScaling(folders.read_json(spark, f"{folder}/divisors.json")),
            CharTfidfEncoding(TEXT_FIELDS, ngram_vocab_df, ngram_vocab_df.count()),
        )
        return cls(
            encoders,
            SnapshotLogistic(LogisticRegressionModel.load(f"{folder}/regression")),
        )


@dataclass(frozen=True)
class SnapshotForest:
    """A random forest of deep trees with balanced class weights.

    MLlib coordinates all nodes of a forest in one thread. The trees are independent, so they are trained
    concurrently as several subforests (``groves``), each on all the training rows.
    """

    groves: Sequence[RandomForestClassificationModel]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_trees: int = FOREST_TREES,
        min_leaf_rows: int = 2,
        max_fit_rows: int = MAX_FOREST_ROWS,
        seed: int = SEED,
    ) -> SnapshotForest:
        """Fit on all rows, or on a seeded, stratified sample of ``max_fit_rows`` if there are more."""
        weighted_df, n_rows = _with_balanced_weights(
            downsample_stratified(
                train_df, max_fit_rows, "pair_id", ["label"], seed + 1
            )
        )

        def fit_subforest(subforest_idx: int) -> RandomForestClassificationModel:
            return RandomForestClassifier(
                weightCol="weight",
                numTrees=len(range(subforest_idx, n_trees, _N_SUBFORESTS)),
                maxDepth=MAX_TREE_DEPTH,
                minInstancesPerNode=min_leaf_rows,
                # MLlib adds the partition index to the seed, so subforest seeds must be far apart.
                seed=seed + (subforest_idx << 24),
                # Cache each row's node ID to avoid sending the partial trees with every task.
                cacheNodeIds=True,
            ).fit(weighted_df)

        # Each running fit caches a copy of the data, so limit concurrency to what saturates the cores.
        spark = train_df.sparkSession
        n_threads = math.ceil(
            spark.sparkContext.defaultParallelism
            / solver_partition_count(spark, n_rows)
        )
        return cls(
            run_concurrently(
                spark, fit_subforest, range(min(n_trees, _N_SUBFORESTS)), n_threads
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_closed``, the mean over all trees. Subforests are scored separately so each task loads only one."""

        def score_subforest(subforest: RandomForestClassificationModel) -> DataFrame:
            # Use decimals so the sum does not depend on aggregation order.
            votes = (subforest.getNumTrees * positive_probability()).cast(
                "decimal(18, 12)"
            )
            return materialize(
                subforest.transform(df).select("pair_id", votes.alias("votes"))
            )

        votes_df = reduce(
            DataFrame.unionByName,
            run_concurrently(df.sparkSession, score_subforest, self.groves),
        )
        mean = F.sum("votes").cast("double") / sum(
            subforest.getNumTrees for subforest in self.groves
        )
        return df.join(
            votes_df.groupBy("pair_id").agg(mean.alias("p_closed")), "pair_id"
        )


def _with_balanced_weights(df: DataFrame) -> tuple[DataFrame, int]:
    """Return deterministically ordered rows with a class-balanced ``weight``, and their count (the total weight)."""
    class_sizes = dict(value_counts(df, "label").collect())
    if not class_sizes:
        raise ValueError("There are no labelled snapshot pairs to train on")
    n_rows = sum(class_sizes.values())
    class_size = F.when(F.col("label") == 1, class_sizes.get(1)).otherwise(
        class_sizes.get(0)
    )
    weighted_df = df.withColumn("weight", n_rows / len(class_sizes) / class_size)
    repartitioned_df = weighted_df.repartition(
        solver_partition_count(df.sparkSession, n_rows), "pair_id"
    )
    return materialize(repartitioned_df.sortWithinPartitions("pair_id")), n_rows
