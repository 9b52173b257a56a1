"""Tests comparing metrics with hand-computed values, and approximate with exact average precision."""

import numpy as np
import pandas as pd
import pytest

from shutterwatch.operators import metrics
from shutterwatch.plans import baseline
from tests.support import collect_as_dict, compute_reference_metrics, records


def test_average_precision_is_not_interpolated(spark):
    scored_df = spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, score double"
    )
    expected = {
        "n_rows": 4,
        "n_closed": 2,
        "precision": 1,
        "recall": 0.5,
        "f1": 2 / 3,
        "average_precision": 5 / 6,
    }
    assert records(metrics.evaluate(scored_df)) == [pytest.approx(expected)]


def test_grouped_metrics_handle_tied_scores_and_single_class(spark):
    groups = {
        "tied": ([1, 0, 1, 0], [0.5, 0.5, 0.5, 0.9]),
        "open": ([0, 0], [0.9, 0.1]),
        "missed": ([1], [0.49]),
    }
    rows = [
        (name, y, score)
        for name, columns in groups.items()
        for y, score in zip(*columns)
    ]
    metrics_df = metrics.evaluate(
        spark.createDataFrame(rows, "city string, y int, score double"), ["city"]
    )
    for name, values in collect_as_dict(metrics_df, "city", *metrics.METRICS).items():
        assert values == pytest.approx(
            tuple(compute_reference_metrics(*groups[name]).values())
        )


@pytest.mark.parametrize(
    "distort",
    [
        lambda s: s,
        lambda s: s.round(),
        lambda s: 1 - 1e-9 * np.exp(-s),
        lambda s: np.exp(20 * s),
        lambda s: s.clip(None, 1),
    ],
    ids=["plain", "few values", "crowded near one", "heavy tail", "tied at the top"],
)
def test_approx_average_precision_is_accurate_across_score_distributions(
    spark, distort
):
    rng = np.random.default_rng(4)
    y = (rng.random(100_000) < 0.2).astype("int32")
    scored_df = spark.createDataFrame(
        pd.DataFrame({"y": y, "score": distort(rng.normal(1.5 * y))})
    )
    exact = metrics.evaluate(scored_df).first()
    estimate = metrics.approx_average_precision(scored_df).first()
    assert (estimate.n_rows, estimate.n_closed) == (len(y), y.sum())
    assert estimate.average_precision == pytest.approx(
        exact.average_precision, abs=0.001
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approx_average_precision_job_matches_exact_job(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (exact,) = records(
        baseline.average_precision(spark, data_dir)
        .where("scope = 'all'")
        .drop("scope", "city")
    )
    assert records(baseline.approx_average_precision(spark, data_dir)) == [
        pytest.approx(exact, abs=0.001)
    ]
