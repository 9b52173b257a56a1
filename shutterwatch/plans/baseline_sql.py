"""DuckDB reference queries for the baseline evaluation jobs."""

from shutterwatch.plans.shared_sql import TRAINING_LABELS

_SCORED = f"""(
    SELECT id, city, y, 1 - confidence AS score FROM places JOIN {TRAINING_LABELS} USING (id)
    WHERE isfinite(confidence))"""

_RATIOS = """if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"""


def _confusion_counts(threshold: str) -> str:
    return f"""count(*) FILTER (y = 1 AND score >= {threshold}) AS tp,
        count(*) FILTER (y = 0 AND score >= {threshold}) AS fp,
        count(*) FILTER (y = 1 AND score < {threshold}) AS fn, count(*) FILTER (y = 0 AND score < {threshold}) AS tn"""


def _precision_recall_curve(group_expr: str) -> str:
    return f"""(
        SELECT *, {_RATIOS} FROM (
            SELECT DISTINCT {group_expr} AS part, score AS threshold, (sum(y) OVER down)::BIGINT AS tp,
                (sum(1 - y) OVER down)::BIGINT AS fp, sum(y) OVER (PARTITION BY {group_expr}) - tp AS fn
            FROM {_SCORED} WINDOW down AS (PARTITION BY {group_expr} ORDER BY score DESC)))"""


def _evaluation_metrics(scored_sql: str, group_expr: str) -> str:
    """Build a subquery that computes the evaluation metrics per group.

    Average precision is computed in an equivalent form: the mean of the precision at each closed row's score.
    """
    return f"""(
        SELECT part, count(*) AS n_rows, count(*) FILTER (y = 1) AS n_closed, {_confusion_counts("0.5")}, {_RATIOS},
            coalesce(avg(at_score) FILTER (y = 1), 0) AS average_precision
        FROM (SELECT *, {group_expr} AS part, avg(y) OVER (PARTITION BY {group_expr} ORDER BY score DESC) AS at_score
            FROM {scored_sql})
        GROUP BY part)"""


THRESHOLD_SWEEP = f"""
    SELECT threshold, {_confusion_counts("threshold")}, {_RATIOS}
    FROM (SELECT unnest([0.3e0, 0.4e0, 0.5e0, 0.6e0, 0.7e0, 0.8e0]) AS threshold) LEFT JOIN {_SCORED} ON true
    GROUP BY threshold"""

PRECISION_RECALL_CURVE = f"""
    SELECT row_number() OVER (ORDER BY threshold DESC) AS point_no, threshold, tp, fp, "precision", recall
    FROM {_precision_recall_curve("true")}"""

AVERAGE_PRECISION = f"""
    SELECT 'city' AS scope, part AS city, n_rows, n_closed, average_precision FROM {_evaluation_metrics(_SCORED, "city")}
    UNION ALL
    SELECT 'all', '', coalesce(max(n_rows), 0), coalesce(max(n_closed), 0), coalesce(max(average_precision), 0)
    FROM {_evaluation_metrics(_SCORED, "true")}"""

CLASSIFICATION_REPORT = f"""
    WITH counts AS (SELECT {_confusion_counts("0.5")} FROM {_SCORED}),
    classes AS (
        SELECT line, {_RATIOS}, tp + fn AS support, tp
        FROM (SELECT 'closed' AS line, tp, fp, fn FROM counts UNION ALL SELECT 'open', tn, fn, fp FROM counts))
    SELECT * EXCLUDE (tp) FROM classes
    UNION ALL SELECT 'accuracy', coalesce(sum(tp) / nullif(sum(support), 0), 0) AS a, a, a, sum(support)::BIGINT
        FROM classes
    UNION ALL SELECT 'macro_avg', avg(COLUMNS('precision|recall|f1')), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted_avg', sum(COLUMNS('precision|recall|f1') * support) / greatest(sum(support), 1),
        sum(support)::BIGINT FROM classes"""

CITY_METRICS = f"""
    SELECT * EXCLUDE (tp, fp, fn, tn) FROM (
        SELECT city, count(*) AS n_rows, sum(y)::BIGINT AS n_closed, avg(y) AS closed_share,
            {_confusion_counts("0.5")}, {_RATIOS}, count(*) FILTER (y = 0 AND score > 0.85e0) AS n_suspicious,
            n_suspicious / greatest(n_rows - n_closed, 1) AS suspicious_share
        FROM {_SCORED} GROUP BY city)"""

_SCORED_WITH_FOLDS = f"(SELECT *, (row_number() OVER (PARTITION BY y ORDER BY id) - 1) % 5 AS fold FROM {_SCORED})"

FOLD_METRIC_SUMMARY = f"""
    SELECT metric, avg(value) AS mean, stddev_pop(value) AS std
    FROM (SELECT unnest(['precision', 'recall', 'f1', 'average_precision']) AS metric)
    LEFT JOIN (
        UNPIVOT {_evaluation_metrics(_SCORED_WITH_FOLDS, "fold")} ON "precision", recall, f1, average_precision
        INTO NAME metric VALUE value) USING (metric)
    GROUP BY metric"""

BEST_F1_THRESHOLDS = f"""
    SELECT part AS city, threshold, "precision", recall, f1 FROM {_precision_recall_curve("city")} WHERE tp + fn > 0
    QUALIFY row_number() OVER (PARTITION BY part ORDER BY f1 DESC, threshold DESC) = 1"""
