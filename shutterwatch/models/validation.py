"""Holdout scoring and noisy-label detection for the closure model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterwatch.models.closure import (
    ClosureModel,
    ModelSpec,
    assign_splits,
    model_inputs,
)
from shutterwatch.operators.metrics import SUSPICION_THRESHOLD
from shutterwatch.operators.splits import NUM_FOLDS, with_folds
from shutterwatch.session import materialize, run_concurrently


class Trial(NamedTuple):
    """A model spec with its training and test sets."""

    spec: ModelSpec
    train: DataFrame
    test: DataFrame


def run_trials(trials: Mapping[str | int, Trial], trial_col: str) -> DataFrame:
    """Return the union of all trials' scored test sets, with each trial's key in ``trial_col``.

    Boosting is a long sequence of short Spark jobs, so the trials are fitted concurrently.
    Trials with the same training DataFrame and seed share one split assignment.
    """
    spark = next(iter(trials.values())).train.sparkSession
    specs_by_group = {}
    for spec, train_df, _ in trials.values():
        specs_by_group.setdefault((train_df, spec.seed), []).append(spec)

    def assign_group_splits(group: tuple[DataFrame, int]) -> DataFrame:
        train_df, seed = group
        return assign_splits(
            train_df.select(model_inputs(*specs_by_group[group])), seed
        )

    splits = dict(
        zip(
            specs_by_group, run_concurrently(spark, assign_group_splits, specs_by_group)
        )
    )

    def run_trial(key: str | int) -> DataFrame:
        spec, train_df, test_df = trials[key]
        return (
            ClosureModel.fit_dealt(splits[train_df, spec.seed], spec)
            .score(test_df)
            .withColumn(trial_col, F.lit(key))
        )

    return materialize(
        reduce(DataFrame.unionByName, run_concurrently(spark, run_trial, trials))
    )


def out_of_fold_scores(
    train_df: DataFrame, spec: ModelSpec = ModelSpec(), n_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a stratified ``fold``, and ``p_closed`` from trees and encoders fitted only on the other folds."""
    df = materialize(with_folds(train_df, folds=n_folds, seed=spec.seed))
    fold = F.col("fold")
    return run_trials(
        {
            n: Trial(spec, df.filter(fold != n), df.filter(fold == n))
            for n in range(n_folds)
        },
        "fold",
    )


def flag_noisy_labels(
    train_df: DataFrame,
    spec: ModelSpec = ModelSpec(),
    threshold: float = SUSPICION_THRESHOLD,
    out_of_fold: bool = False,
) -> DataFrame:
    """Add ``p_closed`` and ``kept``, which is false for open labels scored strictly above ``threshold``.

    The provider often misses closures but rarely reports false ones, so closed labels are always kept.
    Scores are in-sample by default; ``out_of_fold`` costs five fits instead of one, but prevents
    a row's own label from leaking into its score.
    """
    if out_of_fold:
        scored_df = out_of_fold_scores(train_df, spec).drop("fold")
    else:
        scored_df = materialize(ClosureModel.fit(train_df, spec).score(train_df))
    return scored_df.withColumn(
        "kept", (F.col("y") == 1) | (F.col("p_closed") <= threshold)
    )
