"""Parallel ranks against a plain sort, and the properties of the stratified splits."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shutterwatch.operators.ranking import (
    rank_all,
    with_running_totals,
    top_n_per_group,
)
from shutterwatch.operators.splits import sample_per_stratum, with_folds, with_holdout
from shutterwatch.plans import training_data, training_data_sql
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    label_row,
    place,
    records,
    run_sql,
    smoothed_target_mean,
)


@pytest.fixture(scope="module")
def skewed():
    source = random.Random(3)
    rows = [
        (source.choice(["hot", "hot", f"g{n % 40}"]), f"{source.random():.12f}", n % 7)
        for n in range(5000)
    ]
    return pd.DataFrame(rows + [("alone", "𠮷", 1)], columns=["group", "id", "amount"])


def test_running_totals_equal_a_plain_sort(spark, skewed):
    totals = with_running_totals(
        spark.createDataFrame(skewed),
        ["group"],
        [F.desc("id")],
        {"sum": F.col("amount")},
    )
    amounts = skewed.sort_values("id", ascending=False).groupby("group")["amount"]
    expected = skewed.assign(sum=amounts.cumsum(), sum_total=amounts.transform("sum"))
    assert_same_rows(records(totals), expected.to_dict("records"))


def test_rank_all_numbers_without_gaps(spark, skewed):
    ranked, count = rank_all(spark.createDataFrame(skewed), ["id"], "rank", start=10)
    assert count == len(skewed)
    assert collect_as_dict(ranked, "rank", "id") == dict(
        enumerate(sorted(skewed["id"]), start=10)
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_in_groups_for_small_and_large_counts(spark, skewed, count):
    top = top_n_per_group(
        spark.createDataFrame(skewed), ["group"], ["id"], count, "rank"
    )
    expected = skewed.assign(
        rank=skewed.sort_values("id").groupby("group").cumcount() + 1
    ).query("rank <= @count")
    assert_same_rows(records(top), expected.to_dict("records"))


def test_splits_are_exact_for_every_class_size(spark):
    sizes = [1, 2, 3, 7, 8, 12, 13, 1001]
    rows = spark.createDataFrame(
        [(f"{size}-{n}", size) for size in sizes for n in range(size)],
        "id string, y int",
    )
    tested = Counter(
        row["y"] for row in records(with_holdout(rows)) if row["split"] == "test"
    )
    dealt = Counter((row["y"], row["fold"]) for row in records(with_folds(rows)))
    for size in sizes:
        assert tested[size] == round(size / 5)
        assert sum(dealt[size, fold] for fold in range(5)) == size
        assert np.ptp([dealt[size, fold] for fold in range(5)]) <= 1


def test_draws_depend_on_the_seed_alone(spark):
    rows = spark.range(2000).selectExpr("string(id) AS id", "int(id % 7 = 0) AS y")
    reshuffled = rows.orderBy(F.desc("id")).repartition(3)
    assert collect_as_dict(with_folds(rows), "id", "fold") == collect_as_dict(
        with_folds(reshuffled), "id", "fold"
    )
    assert collect_as_dict(with_folds(rows), "id", "fold") != collect_as_dict(
        with_folds(rows, seed=1), "id", "fold"
    )
    samples = [
        collect_as_dict(sample_per_stratum(source, ["y"], 5), "id", "slot")
        for source in (rows, reshuffled)
    ]
    assert samples[0] == samples[1]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_split_jobs_cover_the_training_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(
        data_dir, f"SELECT id, city, y FROM ({training_data_sql.TRAINING_SET})"
    ).to_pylist()
    split = (
        training_data.stratified_holdout_split(spark, data_dir)
        .toPandas()
        .sort_values("id")
    )
    folds = training_data.stratified_folds(spark, data_dir).toPandas().sort_values("id")
    for result in (split, folds):
        assert_same_rows(result[["id", "city", "y"]].to_dict("records"), expected)
    for y in (0, 1):
        assert (split[split.y == y].split == "test").sum() == round(
            (split.y == y).sum() / 5
        )
        assert np.ptp(np.bincount(folds[folds.y == y].fold, minlength=5)) <= 1
    assert (
        abs(np.corrcoef(split.split == "test", range(len(split)))[0, 1])
        < 3 / len(split) ** 0.5
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_cross_fit_uses_the_other_folds_only(spark, request, folder):
    rows = training_data.category_cross_fit_encoding(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert rows.id.is_unique
    for (fold, category), own in rows.groupby(["fold", "category_primary"]):
        others = rows[rows.fold != fold]
        expected = smoothed_target_mean(
            others[others.category_primary == category].y, others.y
        )
        assert own.encoded.to_numpy() == pytest.approx(expected)


def test_cross_fit_without_other_folds_is_null(spark, tables):
    data_dir = tables(places=[place("a")], place_labels=[label_row(1, "a")])
    assert collect_as_dict(
        training_data.category_cross_fit_encoding(spark, data_dir), "id", "encoded"
    ) == {"a": None}
