"""Anomaly scoring for places, trained on open places only.

Implements the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): a histogram is built for
each feature over the open places, and a place's score is the sum of its values' negative log densities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.models.closure import FeatureEncoders, ModelSpec
from shutterwatch.operators.counts import value_counts
from shutterwatch.operators.ranking import with_running_totals

FLAGGED_PERCENT = 5

# Bin 0 holds missing values, bin 1 holds zero, and bin b holds values in [2**(b-2), 2**(b-1)).
_BINS = 33


@dataclass(frozen=True)
class AnomalyModel:
    """HBOS model. ``surprises`` holds the negative log density of each feature and bin among open places."""

    encoders: FeatureEncoders
    surprises: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, open_places: DataFrame) -> AnomalyModel:
        """Fit histograms on the closure model's features, excluding the category."""
        encoders = FeatureEncoders.fit(open_places, ModelSpec(rated=()))
        values = open_places.select(
            F.posexplode(_feature_values(encoders)).alias("feature", "value")
        )
        histograms = [[1] * _BINS for _ in encoders.names()]
        for feature, bin_index, count in (
            values.groupBy("feature", _bin_index(F.col("value"))).count().collect()
        ):
            histograms[feature][bin_index] += count
        widths = [2 ** max(bin_index - 2, 0) for bin_index in range(_BINS)]
        neg_log_densities = [
            [math.log(sum(bins) * width / count) for count, width in zip(bins, widths)]
            for bins in histograms
        ]
        return cls(encoders, neg_log_densities)

    def score(self, df: DataFrame) -> DataFrame:
        """Add an ``anomaly_score`` column."""
        lookup = F.expr(
            f"array({', '.join(f'{value!r}D' for bins in self.surprises for value in bins)})"
        )
        feature_scores = F.transform(
            "values",
            lambda value, feature: F.get(lookup, feature * _BINS + _bin_index(value)),
        )
        total = F.aggregate(feature_scores, F.lit(0.0), lambda acc, x: acc + x)
        return df.withColumn("values", _feature_values(self.encoders)).select(
            *df.columns, total.alias("anomaly_score")
        )


def compute_anomaly_threshold(
    open_scores: DataFrame, percent: float = FLAGGED_PERCENT
) -> float:
    """Return the lowest score exceeded by at most ``percent`` percent of rows, or infinity for empty input."""
    counts = value_counts(open_scores, "anomaly_score")
    ranked = with_running_totals(
        counts, [], [F.desc("anomaly_score")], {"reaching": F.col("n_rows")}
    )
    candidates = ranked.filter(
        100 * (F.col("reaching") - F.col("n_rows")) <= percent * F.col("reaching_total")
    )
    return candidates.agg(F.coalesce(F.min("anomaly_score"), F.lit(math.inf))).first()[
        0
    ]


def _feature_values(encoders: FeatureEncoders) -> Column:
    """Return a dense array of all feature values, since an absent source can be as anomalous as a present one."""
    return F.concat(encoders.numbers(), encoders.sources.flags().cast("array<double>"))


def _bin_index(value: Column) -> Column:
    log2_bin = F.length(F.bin(value.cast("long"))) + 1
    return F.when(value >= 1, log2_bin).when(value == 0, 1).otherwise(0)
