"""Test the closure model and its related jobs, evaluating on held-out rows."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shutterwatch.models.boosting import BoostedTrees
from shutterwatch.models.closure import (
    NUMERIC_FEATURES,
    ClosureModel,
    FeatureEncoders,
    ModelSpec,
)
from shutterwatch.models.validation import out_of_fold_scores
from shutterwatch.operators.metrics import METRICS
from shutterwatch.operators.snapshots import CHANGE_COLUMNS
from shutterwatch.plans import (
    audits,
    end_to_end,
    experiments,
    labeling_sql,
    scoring,
    training,
    websites_sql,
)
from shutterwatch.plans.inputs import load_training_rows
from shutterwatch.plans.shared_sql import CITY_PLACES
from shutterwatch.plans.training_data_sql import SCORING_SET, TRAINING_SET
from shutterwatch.session import materialize
from shutterwatch.sources.store import Store
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    collect_as_dict,
    label_row,
    place,
    compute_reference_metrics,
    records,
    roc_auc,
    run_sql,
    stopped_while_writing,
)

SMALL_MODEL_SPEC = ModelSpec(max_trees=5)


@pytest.fixture(scope="module")
def labeled(small_dir):
    return run_sql(small_dir, TRAINING_SET).to_pandas().set_index("id")


def assert_stratified(pdf):
    assert (
        pdf[pdf.split == "test"].y.value_counts().to_dict()
        == (pdf.y.value_counts() / 5).round().to_dict()
    )


def test_training_ranks_held_out_places_and_saves_model_and_reports(
    spark, medium_dir, out_dir
):
    result_df = training.train_closure_model(spark, medium_dir, out_dir=out_dir)
    expected_sql = f"SELECT id, city, y, weight FROM ({TRAINING_SET})"
    assert_matches_sql(
        result_df.select("id", "city", "y", "weight"), medium_dir, expected_sql
    )
    pdf = result_df.toPandas()
    store = Store(spark, out_dir)
    test_pdf = pdf[pdf.split == "test"]
    assert_stratified(pdf)
    assert roc_auc(test_pdf.y, test_pdf.p_closed) > 0.84
    reported_f1 = collect_as_dict(
        store.read_report("holdout_thresholds"), "threshold", "f1"
    )
    assert (
        reported_f1[0.5]
        == compute_reference_metrics(test_pdf.y, test_pdf.p_closed)["f1"]
    )

    rescored_df = training.load_model(store).score(
        load_training_rows(store, medium_dir)
    )
    assert collect_as_dict(rescored_df, "id", "p_closed") == dict(
        zip(pdf.id, pdf.p_closed)
    )
    assert (
        collect_as_dict(
            store.read_report("top_features"), "feature", "importance_rank"
        )["days_since_update"]
        <= 3
    )


def make_synthetic_training_set(spark, n_rows):
    """Build a synthetic training set in which a place is closed if its record is at least 368 days old."""
    days = 360 + F.col("id") % 10
    columns = dict.fromkeys(
        [*NUMERIC_FEATURES, *CHANGE_COLUMNS, "neighbors", "cluster"], F.lit(0)
    ) | {
        "days_since_update": days,
        "y": (days >= 368).cast("int"),
        "weight": F.lit(1.0),
        "category_primary": F.lit("shop"),
        "source_datasets": F.array(F.lit("map")),
        "address_region": F.col("id").cast("string"),
        "address_country": F.lit("xx"),
    }
    return spark.range(n_rows).withColumns(columns)


@pytest.mark.parametrize(("max_fit_rows", "n_fitted"), [(1000, 1000), (500, 500)])
def test_final_fit_uses_all_rows_up_to_max_fit_rows(
    spark, monkeypatch, max_fit_rows, n_fitted
):
    fit_inputs, original_fit = [], BoostedTrees.fit
    monkeypatch.setattr(
        BoostedTrees,
        "fit",
        lambda df, *args: fit_inputs.append(df) or original_fit(df, *args),
    )
    df = make_synthetic_training_set(spark, 1000)
    model = ClosureModel.fit(df, replace(SMALL_MODEL_SPEC, max_fit_rows=max_fit_rows))
    examples = fit_inputs[-1].collect()
    feature_index = model.encoders.names().index("days_since_update")
    assert (len({row.id for row in examples}), sum(row.y for row in examples)) == (
        n_fitted,
        n_fitted / 5,
    )
    assert all(row.features[feature_index] == 360 + row.id % 10 for row in examples)
    assert model.score(df).where("(p_closed >= 0.5) = (y = 1)").count() == 1000


def test_high_cardinality_region_encoding_is_sparse(spark):
    df = make_synthetic_training_set(spark, 5000)
    model = ClosureModel.fit(
        df, experiments.ablation_variants(SMALL_MODEL_SPEC)["with_region"]
    )
    vector = model.encoders.transform(df).first().features
    assert vector.size > 5000 and len(vector.indices) == len(NUMERIC_FEATURES) + 4


def test_ablation_variants_use_expected_features(spark):
    df = make_synthetic_training_set(spark, 20)
    standard_features = {*NUMERIC_FEATURES, "category_primary", "src_map"}
    variants = experiments.ablation_variants(ModelSpec())
    assert {
        name: set(FeatureEncoders.fit(df, spec).names())
        for name, spec in variants.items()
    } == {
        "standard": standard_features,
        "no_url_alive": standard_features - {"url_alive"},
        "no_category": standard_features - {"category_primary"},
        "with_geography": standard_features | {"neighbors", "cluster"},
        "with_region": standard_features | {"address_region", "address_country"},
        "with_release_deltas": standard_features | set(CHANGE_COLUMNS),
    }


def test_all_encoder_types_round_trip_through_save_and_load(
    spark, awkward_dir, out_dir
):
    df = materialize(load_training_rows(Store(spark), awkward_dir))
    model = ClosureModel.fit(
        df, replace(SMALL_MODEL_SPEC, one_hot=("address_region", "address_country"))
    )
    model.save(spark, out_dir)
    unseen_values = {
        "category_primary": F.lit("new"),
        "address_region": F.lit("new"),
        "id": F.concat(F.lit("new "), "id"),
    }
    combined_df = df.unionByName(
        df.withColumns(unseen_values | {"source_datasets": F.array(F.lit("new"))})
    )
    scores = collect_as_dict(model.score(combined_df), "id", "p_closed")
    loaded_model = ClosureModel.load(spark, out_dir)
    assert len(scores) == 2 * df.count()
    assert all(0 <= score <= 1 for score in scores.values())
    assert collect_as_dict(loaded_model.score(combined_df), "id", "p_closed") == scores
    assert sum(loaded_model.importances().values()) == pytest.approx(1)


def test_model_distinguishes_unchecked_from_dead_websites(spark, tables):
    alive_by_id = {str(n): (True, False, None)[n % 3] for n in range(300)}
    data_dir = tables(
        places=[place(key) for key in alive_by_id],
        place_labels=[
            label_row(int(key), key, "closed" if alive is None else "open")
            for key, alive in alive_by_id.items()
        ],
        url_status=[
            {"place_id": key, "alive": alive}
            for key, alive in alive_by_id.items()
            if alive is not None
        ],
    )
    assert (
        training.train_closure_model(spark, data_dir, spec=SMALL_MODEL_SPEC)
        .where("predicted <> y")
        .isEmpty()
    )


def test_category_encoding_does_not_leak_target(spark, tables):
    labels = np.random.default_rng(6).choice(["open", "closed"], 1500)
    data_dir = tables(
        places=[
            place(str(n), categories={"primary": f"category {n // 2}"})
            for n in range(len(labels))
        ],
        place_labels=[label_row(n, str(n), label) for n, label in enumerate(labels)],
    )
    scored_pdf = out_of_fold_scores(
        load_training_rows(Store(spark), data_dir), SMALL_MODEL_SPEC
    ).toPandas()
    assert roc_auc(scored_pdf.y, scored_pdf.p_closed) == pytest.approx(0.5, abs=0.06)


def test_cross_validation_scores_each_place_once(spark, small_dir, labeled, out_dir):
    pdf = training.cross_validate_closure_model(
        spark, small_dir, out_dir=out_dir
    ).toPandas()
    assert sorted(pdf.id) == sorted(labeled.index)
    assert all(
        np.ptp(np.bincount(class_pdf.fold)) <= 1 for _, class_pdf in pdf.groupby("y")
    )
    assert roc_auc(pdf.y, pdf.p_closed) > 0.75
    fold_metrics = pd.DataFrame(
        [
            compute_reference_metrics(fold.y, fold.p_closed)
            for _, fold in pdf.groupby("fold")
        ]
    )
    summary = collect_as_dict(
        Store(spark, out_dir).read_report("cv_summary"), "metric", "mean", "std"
    )
    assert summary == {
        name: pytest.approx((fold_metrics[name].mean(), fold_metrics[name].std(ddof=0)))
        for name in METRICS
    }


@pytest.mark.parametrize("out_of_fold", [False, True])
def test_cleaning_drops_only_open_labels_scored_above_threshold(
    spark, small_dir, out_dir, out_of_fold
):
    options = {
        "out_dir": out_dir,
        "spec": SMALL_MODEL_SPEC,
        "cut": 0.6,
        "out_of_fold": out_of_fold,
    }
    pdf = training.clean_open_labels(spark, small_dir, **options).toPandas()
    store = Store(spark, out_dir)
    assert (~pdf.kept == ((pdf.y == 0) & (pdf.p_closed > 0.6))).all()
    assert set(
        collect_as_dict(
            store.table("cleaned_training_set").read(), "id", "days_since_update"
        )
    ) == set(pdf[pdf.kept].id)
    assert (
        store.read_report("label_cleaning").first().n_removed == (~pdf.kept).sum() > 0
    )


def test_training_run_reports_metrics_per_stage(spark, small_dir, labeled, out_dir):
    stages = {
        row["stage"]: row
        for row in records(
            training.closure_training_run(spark, small_dir, out_dir=out_dir)
        )
    }
    n_removed = Store(spark, out_dir).read_report("label_cleaning").first().n_removed
    assert (stages["cv"]["n_rows"], stages["cleaned_cv"]["n_rows"]) == (
        len(labeled),
        len(labeled) - n_removed,
    )
    assert (
        stages["cv"]["n_closed"] == stages["cleaned_cv"]["n_closed"] == labeled.y.sum()
    )
    assert stages["holdout"]["n_closed"] == round(labeled.y.sum() / 5)
    for stage, row in stages.items():
        assert row["average_precision"] > 2 * row["n_closed"] / row["n_rows"]
        assert (row["f1_std"] is None) == (stage == "holdout")


def test_importances_include_only_allowed_features(spark, small_dir):
    pdf = training.closure_feature_importance(
        spark, small_dir, spec=SMALL_MODEL_SPEC
    ).toPandas()
    assert pdf.importance_rank.tolist() == list(range(1, 16))
    assert pdf.equals(
        pdf.sort_values(["importance", "feature"], ascending=[False, True])
    )
    assert all(
        name in (*NUMERIC_FEATURES, "category_primary") or name.startswith("src_")
        for name in pdf.feature
    )


def test_saved_model_scores_without_labels(spark, small_dir, labeled, tables, out_dir):
    pdf = (
        scoring.score_all_places(spark, small_dir, out_dir=out_dir)
        .toPandas()
        .set_index("id")
    )
    assert sorted(pdf.index) == sorted(
        run_sql(small_dir, "SELECT id FROM places")["id"].to_pylist()
    )
    assert ((pdf.status == "closed") == (pdf.p_closed >= 0.5)).all()
    assert roc_auc(labeled.y, pdf.p_closed[labeled.index]) > 0.8
    unlabeled_dir = tables(places=[place("a"), place("b", lat=0.0)])
    scored_df = scoring.score_all_places(
        spark, unlabeled_dir, out_dir=out_dir, retrain=False
    )
    scores = collect_as_dict(scored_df, "id", "p_closed")
    assert scores["a"] == scores["b"]


def test_pseudo_labels_respect_confidence_thresholds(spark, small_dir):
    result_df = scoring.pseudo_label_places(spark, small_dir)
    assert_matches_sql(
        result_df.select("id", "city"),
        small_dir,
        f"SELECT id, city FROM ({SCORING_SET})",
    )
    pdf = result_df.toPandas()
    expected = np.select(
        [pdf.p_closed < 0.1, pdf.p_closed > 0.8], ["open", "closed"], ""
    )
    assert (pdf.pseudo_label.fillna("") == expected).all()
    recent_pdf = pdf[pdf.days_since_update.between(0, 90)]
    assert pdf[pdf.days_since_update > 365].p_closed.mean() > recent_pdf.p_closed.mean()


def test_active_learning_queue_selects_most_uncertain_one_percent(
    spark, small_dir, labeled, out_dir
):
    queue_df = scoring.active_learning_queue(
        spark, small_dir, out_dir=out_dir, spec=SMALL_MODEL_SPEC
    )
    pool_pdf = Store(spark, out_dir).table("pool_scores").read().toPandas()
    assert set(pool_pdf.id) == set(
        run_sql(small_dir, "SELECT id FROM places")["id"].to_pylist()
    ) - set(labeled.index)
    expected_ids = (
        pool_pdf.assign(gap=abs(pool_pdf.p_closed - 0.5))
        .sort_values(["gap", "id"])
        .id[: math.ceil(len(pool_pdf) / 100)]
    )
    assert collect_as_dict(queue_df, "queue_rank", "id", "pool_size") == {
        n: (key, len(pool_pdf)) for n, key in enumerate(expected_ids, start=1)
    }


@pytest.mark.parametrize("size", [0, 1, 101, 300, 50_000])
def test_select_most_uncertain_returns_exact_top_percent(spark, size):
    pool_df = spark.range(size).selectExpr(
        "id", f"double(id * 7919 % {max(size, 1)}) AS uncertainty_gap"
    )
    queue = collect_as_dict(
        scoring.select_most_uncertain(pool_df, 1.0), "queue_rank", "uncertainty_gap"
    )
    assert queue == {rank + 1: rank for rank in range(-(-size // 100))}


def test_suspicious_places_are_written_to_audit_sheet(
    spark, small_dir, labeled, out_dir
):
    pdf = audits.suspicious_open_sheet(spark, small_dir, out_dir=out_dir).toPandas()
    assert 0 < len(pdf) < 0.15 * (labeled.y == 0).sum()
    assert (pdf.p_closed > 0.7).all() and (labeled.y[pdf.id] == 0).all()
    ranked_pdf = pdf.sort_values(["p_closed", "id"], ascending=[False, True])
    assert ranked_pdf.sheet_rank.tolist() == [*range(1, len(pdf) + 1)]
    (path,) = Path(
        Store(spark, out_dir).table("suspicious_open_audit").newest_folder()
    ).glob("part-*")
    sheet_pdf = pd.read_csv(path, skiprows=1)
    assert sheet_pdf.model_P_closed.to_numpy() == pytest.approx(
        sorted(pdf.p_closed, reverse=True), abs=0.0005
    )
    assert sheet_pdf["Model correct"].isna().all()


def test_higher_positive_weight_increases_recall(spark, medium_dir):
    result_df = experiments.positive_weight_tuning(
        spark, medium_dir, spec=ModelSpec(max_trees=20)
    )
    pdf = result_df.toPandas().set_index("positive_weight")
    assert pdf.recall[5] > pdf.recall[3] and pdf.precision[5] < pdf.precision[3]
    assert (pdf.n_train + pdf.n_test == len(run_sql(medium_dir, TRAINING_SET))).all()


def test_ablation_keeps_every_row_in_every_variant(spark, small_dir, labeled):
    pdf = experiments.feature_ablation(spark, small_dir).toPandas()
    assert len(set(pdf.variant)) == 6 and pdf.average_precision.nunique() >= 5
    assert (pdf.n_train + pdf.n_test == len(labeled)).all()
    assert (pdf.average_precision > 2 * labeled.y.mean()).all()


def test_city_comparison_evaluates_every_model_on_every_city(spark, small_dir, labeled):
    pdf = experiments.multi_city_comparison(
        spark, small_dir, spec=SMALL_MODEL_SPEC, cities=["nowhere", "sf"]
    ).toPandas()
    stratum_sizes = labeled.groupby(["city", "y"]).size()
    n_test = (stratum_sizes / 5).round().groupby("city").sum()
    n_train = stratum_sizes.groupby("city").sum() - n_test
    assert dict(zip(pdf.trained_on, pdf.n_train)) == {
        "nowhere_sf": n_train["sf"],
        "all": n_train.sum(),
    }
    for _, model_metrics in pdf.groupby("trained_on"):
        assert (
            dict(zip(model_metrics.city, model_metrics.n_test))
            == n_test[n_test > 0].to_dict()
        )


def test_anomaly_detection_ranks_closed_places_and_limits_false_positives(
    spark, small_dir
):
    pdf = experiments.open_place_anomalies(spark, small_dir).toPandas()
    labeled_pdf = pdf.dropna()
    open_scores = pdf[pdf.y == 0].anomaly_score
    assert np.isfinite(pdf.anomaly_score).all()
    assert roc_auc(labeled_pdf.y, labeled_pdf.anomaly_score) > 0.65
    threshold = min(
        score for score in open_scores if (open_scores > score).mean() <= 0.05
    )
    assert (pdf.flagged == (pdf.anomaly_score > threshold)).all()


def test_trains_on_removals_as_proxy_labels(spark, medium_dir):
    result_df = experiments.train_on_removals(spark, medium_dir)
    expected_sql = """SELECT id, (id NOT IN (SELECT id FROM places))::INT AS y FROM place_history
        WHERE release = (SELECT min(release) FROM place_history)"""
    assert_matches_sql(result_df.select("id", "y"), medium_dir, expected_sql)
    pdf = result_df.toPandas()
    assert_stratified(pdf)
    assert (
        roc_auc(pdf[pdf.split == "test"].y, pdf[pdf.split == "test"].p_removed) > 0.65
    )


def test_pipeline_runs_all_stages_and_resumes_after_failure(spark, small_dir, out_dir):
    with stopped_while_writing("city_training_set"):
        end_to_end.release_to_predictions(spark, small_dir, out_dir=out_dir)
    with stopped_while_writing("predictions"):
        end_to_end.release_to_predictions(
            spark, "the input is no longer needed", out_dir=out_dir
        )
    mtimes_before = get_file_mtimes(out_dir)
    result_df = end_to_end.release_to_predictions(
        spark, "the input is no longer needed", out_dir=out_dir
    )
    assert all(
        "/predictions/" in str(path)
        for path in get_file_mtimes(out_dir).keys() - mtimes_before.keys()
    )

    expected_sql = f"""SELECT id, city, label, match_status, alive::DOUBLE AS url_alive,
            if(label IN ('open', 'closed'), coalesce(0.5 + 0.5 * match_score, 1), NULL) AS weight
        FROM (SELECT id, min(city) AS city FROM {CITY_PLACES} GROUP BY id)
        JOIN ({labeling_sql.PLACE_LABELS}) ON id = place_id
        LEFT JOIN ({websites_sql.CHECKED_WEBSITES}) USING (place_id)"""
    assert_matches_sql(result_df.drop("split", "p_closed"), small_dir, expected_sql)
    pdf = result_df.toPandas().eval("y = label == 'closed'")
    assert ((pdf.split == "unlabeled") == pdf.weight.isna()).all()
    assert_stratified(pdf[pdf.split != "unlabeled"])
    assert roc_auc(pdf[pdf.split == "test"].y, pdf[pdf.split == "test"].p_closed) > 0.7
