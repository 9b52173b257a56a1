"""Unweighted classification metrics for closure scores.

All functions take rows with ``y`` (1 for closed, the positive class) and ``score``. A ratio with a
zero denominator is 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import to_indicator, ratio_or_zero
from shutterwatch.operators.ranking import with_running_totals

DECISION_THRESHOLD = 0.5
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
# An open label is flagged as suspicious when its score is strictly above this threshold.
SUSPICION_THRESHOLD = 0.85

METRICS = ("precision", "recall", "f1", "average_precision")


def predicted(score: Column) -> Column:
    """Return 1 (closed) if the score is at or above the decision threshold, else 0."""
    return to_indicator(score >= DECISION_THRESHOLD)


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Compute the ``precision``, ``recall`` and ``f1`` columns from confusion counts."""
    return [
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each threshold in a single pass."""
    points = [
        F.struct(F.lit(float(cutoff)).alias("threshold"), *_confusion_counts(cutoff))
        for cutoff in thresholds
    ]
    counts = scored.agg(F.array(*points).alias("points")).select(F.inline("points"))
    return counts.select(
        "*", *precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn"))
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    n_open = tn + fp
    n_closed = tp + fn
    total = tp + fp + fn + tn
    open_metrics = precision_recall_f1(tn, fn, fp)
    closed_metrics = precision_recall_f1(tp, fp, fn)
    report_lines = {
        "open": (open_metrics, n_open),
        "closed": (closed_metrics, n_closed),
        "accuracy": ([ratio_or_zero(tp + tn, total)] * 3, total),
        "macro_avg": (
            [(a + b) / 2 for a, b in zip(open_metrics, closed_metrics)],
            total,
        ),
        "weighted_avg": (
            [
                ratio_or_zero(a * n_open + b * n_closed, total)
                for a, b in zip(open_metrics, closed_metrics)
            ],
            total,
        ),
    }
    rows = [
        F.struct(
            F.lit(line).alias("line"),
            *[v.alias(name) for name, v in zip(METRICS, values)],
            support.alias("support"),
        )
        for line, (values, support) in report_lines.items()
    ]
    return scored.agg(*_confusion_counts(DECISION_THRESHOLD)).select(
        F.inline(F.array(*rows))
    )


def group_report(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report row count, closed share, precision, recall, F1 and suspicious open labels for each group."""
    is_suspicious = (F.col("y") == 0) & (F.col("score") > SUSPICION_THRESHOLD)
    counts = scored.groupBy(*group_cols).agg(
        *_sizes(),
        *_confusion_counts(DECISION_THRESHOLD),
        F.count_if(is_suspicious).alias("n_suspicious"),
    )
    return counts.select(
        *group_cols,
        "n_rows",
        "n_closed",
        ratio_or_zero("n_closed", "n_rows").alias("closed_share"),
        *precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn")),
        "n_suspicious",
        ratio_or_zero("n_suspicious", F.col("n_rows") - F.col("n_closed")).alias(
            "suspicious_share"
        ),
    )


def precision_recall_curve(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one curve point per group and distinct score (``threshold``), numbered by descending score.

    ``n_rows`` and ``n_closed`` count the rows at that score; ``tp`` and ``fp`` count those at or above it.
    """
    score_counts = scored.groupBy(*group_cols, F.col("score").alias("threshold")).agg(
        *_sizes()
    )
    increments = {
        "point_no": F.lit(1),
        "tp": F.col("n_closed"),
        "fp": F.col("n_rows") - F.col("n_closed"),
    }
    curve = with_running_totals(
        score_counts, group_cols, [F.desc("threshold")], increments
    )
    metrics = precision_recall_f1(
        F.col("tp"), F.col("fp"), F.col("tp_total") - F.col("tp")
    )
    return curve.select(
        *group_cols, "point_no", "threshold", "n_rows", "n_closed", "tp", "fp", *metrics
    )


def evaluate(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_closed`` and the four :data:`METRICS` for each group.

    Average precision is the sum of precision times the increase in recall over the distinct scores.
    It differs from MLlib's area under the PR curve, which interpolates.
    """

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    n_rows = F.col("n_rows")
    n_closed = F.col("n_closed")
    prediction = predicted(F.col("threshold"))
    tp = sum_or_zero(n_closed * prediction)
    return (
        precision_recall_curve(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            sum_or_zero(n_rows).alias("n_rows"),
            sum_or_zero(n_closed).alias("n_closed"),
            *precision_recall_f1(
                tp, sum_or_zero(n_rows * prediction) - tp, sum_or_zero(n_closed) - tp
            ),
            ratio_or_zero(
                sum_or_zero(F.col("precision") * n_closed), sum_or_zero(n_closed)
            ).alias("average_precision"),
        )
    )


def best_f1(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes F1 in each group with a closed row; ties go to the highest threshold."""
    curve = precision_recall_curve(scored, group_cols).filter(F.col("tp") > 0)
    best = curve.groupBy(*group_cols).agg(
        F.max(F.struct("f1", "threshold", "precision", "recall")).alias("best")
    )
    return best.select(
        *group_cols, "best.threshold", "best.precision", "best.recall", "best.f1"
    )


def fold_summary(fold_metrics: DataFrame) -> DataFrame:
    """Compute each metric's mean and population standard deviation over the output of :func:`evaluate`."""
    summaries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.avg(name).alias("mean"),
            F.stddev_pop(name).alias("std"),
        )
        for name in METRICS
    ]
    return fold_metrics.agg(F.array(*summaries).alias("lines")).select(
        F.inline("lines")
    )


def approx_average_precision(scored: DataFrame, n_buckets: int = 4096) -> DataFrame:
    """Return ``n_rows``, ``n_closed`` and an estimate of average precision without sorting the input.

    Scores are bucketed by the quantiles of the closed rows. Each quantile value gets its own bucket,
    so heavy ties are exact; buckets between quantiles use the precision at their midpoint. Each of those
    holds about ``1 / n_buckets`` of the recall, which bounds the error by roughly ``ln(n_buckets) / n_buckets``.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{step / n_buckets}D' for step in range(n_buckets + 1))})"
    )
    quantiles = scored.filter(F.col("y") == 1).agg(
        F.percentile_approx("score", probabilities, 8 * n_buckets)
    ).first()[0] or [0.0]
    splits = sorted(
        {
            -math.inf,
            math.inf,
            *quantiles,
            *(math.nextafter(value, math.inf) for value in quantiles),
        }
    )
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="band").transform(
        scored
    )
    bucket_counts = bucketed.groupBy("band").agg(
        *_sizes(), (F.min("score") == F.max("score")).alias("is_tie")
    )

    increments = {"tp": F.col("n_closed"), "called": F.col("n_rows")}
    curve = with_running_totals(bucket_counts, [], [F.desc("band")], increments)
    midpoint_factor = F.when(F.col("is_tie"), 0.0).otherwise(0.5)
    precision = (F.col("tp") - midpoint_factor * (F.col("n_closed") - 1)) / (
        F.col("called") - midpoint_factor * (F.col("n_rows") - 1)
    )
    return curve.agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_rows", "n_closed")
        ],
        ratio_or_zero(F.sum(precision * F.col("n_closed")), F.sum("n_closed")).alias(
            "average_precision"
        ),
    )


def _sizes() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.count_if(F.col("y") == 1).alias("n_closed")]


def _confusion_counts(threshold: float) -> list[Column]:
    is_closed = F.col("y") == 1
    is_predicted_closed = F.col("score") >= threshold
    return [
        F.count_if(is_closed & is_predicted_closed).alias("tp"),
        F.count_if(~is_closed & is_predicted_closed).alias("fp"),
        F.count_if(is_closed & ~is_predicted_closed).alias("fn"),
        F.count_if(~is_closed & ~is_predicted_closed).alias("tn"),
    ]
