"""Jobs that evaluate the baseline for closure models: one minus the map's confidence score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import is_finite
from shutterwatch.operators import metrics
from shutterwatch.operators.assembly import join_trusted_labels
from shutterwatch.operators.ranking import rank_in_groups
from shutterwatch.operators.splits import NUM_FOLDS
from shutterwatch.session import materialize, run_concurrently
from shutterwatch.sources.tables import read_table


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's precision, recall and F1 at thresholds from 0.3 to 0.8."""
    return metrics.threshold_sweep(_baseline_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's full precision-recall curve, one point per distinct score."""
    return metrics.precision_recall_curve(_baseline_scores(spark, data_dir)).drop(
        "n_rows", "n_closed", "f1"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's average precision, overall and per city."""
    scored = materialize(_baseline_scores(spark, data_dir).drop("id"))
    overall, per_city = run_concurrently(
        spark,
        lambda group_columns: metrics.evaluate(scored, group_columns),
        [[], ["city"]],
    )
    metric_columns = ["n_rows", "n_closed", "average_precision"]
    overall = overall.selectExpr("'all' AS scope", "'' AS city", *metric_columns)
    return overall.unionByName(
        per_city.selectExpr("'city' AS scope", "city", *metric_columns)
    )


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline's average precision from a quantile sketch, without ranking the rows."""
    return metrics.approx_average_precision(
        materialize(_baseline_scores(spark, data_dir).select("y", "score"))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline's precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.classification_report(_baseline_scores(spark, data_dir))


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline per city, and count the places labelled open that have a high closure score."""
    return metrics.group_report(_baseline_scores(spark, data_dir), ["city"])


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the baseline's metrics across five stratified folds, assigned round-robin in id order."""
    ranked = rank_in_groups(
        _baseline_scores(spark, data_dir).drop("city"), ["y"], ["id"], "rank"
    )
    return metrics.fold_summary(
        metrics.evaluate(
            ranked.withColumn("fold", (F.col("rank") - 1) % NUM_FOLDS), ["fold"]
        )
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes the baseline's F1 in each city."""
    return metrics.best_f1(_baseline_scores(spark, data_dir), ["city"])


def _baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    places = read_table(spark, data_dir, "places").filter(is_finite("confidence"))
    labeled = join_trusted_labels(places, read_table(spark, data_dir, "place_labels"))
    return labeled.select("id", "city", "y", (1 - F.col("confidence")).alias("score"))
