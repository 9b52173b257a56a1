"""Tests that model jobs avoid unnecessary materialization, shuffles and recomputation. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from shutterwatch.models.closure import FeatureEncoders, ModelSpec
from shutterwatch.operators.encoders import TargetEncoding, cross_fit_target_encode
from shutterwatch.plans import audits, end_to_end, experiments, scoring, training
from shutterwatch.session import materialize
from shutterwatch.streaming.places import stream_score_places
from tests.support import city, get_final_plan, label_row, place, provider_source

SINGLE_TREE_SPEC = ModelSpec(max_trees=1)
UNUSED_COLUMN = "address_postcode"


class FitReached(Exception):
    """Raised to abort a job once its training data is ready for fitting."""


@pytest.fixture(scope="module")
def data_dir(tables):
    return tables(
        places=[place(str(n)) for n in range(40)],
        place_history=[place(str(n), release="2025-01") for n in range(50)],
        place_labels=[
            label_row(n, str(n), ("open", "closed", None)[n % 3]) for n in range(30)
        ],
    )


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the columns of each DataFrame checkpointed during the test."""
    df_class, column_lists = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: column_lists.append(df.columns) or original_checkpoint(df),
    )
    return column_lists


@pytest.fixture
def written(monkeypatch):
    """Record the columns of each DataFrame written to Parquet during the test."""
    column_lists = []
    original_parquet = DataFrameWriter.parquet

    def spy_on_parquet(writer, path, **options):
        column_lists.append(writer._df.columns)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    return column_lists


@pytest.fixture
def stored_plans(spark, session_settings, monkeypatch):
    """Record the plan of each checkpointed or written DataFrame, with auto-broadcast off to simulate large inputs."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def spy_on_parquet(writer, path, **options):
        plans.append(get_final_plan(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_final_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    return plans


@pytest.fixture
def wide_copies(spark, data_dir, checkpoints, monkeypatch):
    """Return a function that runs a job until fitting and counts checkpoints containing a column no model reads."""

    def abort_fit(*_):
        raise FitReached

    def count_unpruned_checkpoints(job):
        with pytest.raises(FitReached):
            job(spark, data_dir)
        assert checkpoints
        return sum(UNUSED_COLUMN in columns for columns in checkpoints)

    monkeypatch.setattr(FeatureEncoders, "fit", abort_fit)
    return count_unpruned_checkpoints


def test_training_run_prunes_columns_before_split(wide_copies):
    assert wide_copies(training.closure_training_run) == 1


def test_ablation_prunes_columns_before_split(wide_copies):
    assert wide_copies(experiments.feature_ablation) == 0


@pytest.mark.parametrize(("n_categories", "is_broadcast"), [(7, True), (20_000, False)])
def test_target_encoding_broadcasts_only_small_rate_tables(
    spark, session_settings, capsys, n_categories, is_broadcast
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    columns = (
        f"string(id % {n_categories}) AS category",
        "int(id % 2) AS y",
        "int(id % 5) AS fold",
    )
    df = materialize(spark.range(20_000).selectExpr(*columns))
    encoding = TargetEncoding.fit(df, "category")
    for encoded_df in (
        cross_fit_target_encode(df, "category", "rate"),
        encoding.transform(df, "rate"),
    ):
        encoded_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert encoded_df.filter("rate BETWEEN 0 AND 1").count() == 20_000


def test_weight_tuning_prunes_columns_and_splits_once(wide_copies, checkpoints):
    assert wide_copies(experiments.positive_weight_tuning) == 0
    assert sum("tenth" in columns for columns in checkpoints) == 1


def test_training_vectors_are_written_without_source_columns(spark, data_dir, written):
    assert (
        training.train_closure_model(spark, data_dir, spec=SINGLE_TREE_SPEC).count()
        == 20
    )
    assert [columns for columns in written if "tenth" in columns] == [
        ["id", "y", "weight", "tenth", "features"]
    ]


def test_active_learning_queue_prunes_unused_columns(wide_copies):
    assert wide_copies(scoring.active_learning_queue) == 0


def test_suspicious_open_sheet_prunes_columns_before_fit(wide_copies):
    assert wide_copies(audits.suspicious_open_sheet) == 0


def test_scoring_writes_feature_vectors_only_for_training(spark, data_dir, written):
    assert (
        scoring.score_all_places(spark, data_dir, spec=SINGLE_TREE_SPEC).count() == 40
    )
    assert sum("features" in columns for columns in written) == 1


def test_city_comparison_prunes_columns_before_split(wide_copies):
    assert wide_copies(experiments.multi_city_comparison) == 0


def test_stream_scoring_stages_only_feature_columns(spark, data_dir, written):
    assert stream_score_places(spark, data_dir, spec=SINGLE_TREE_SPEC).count() == 40
    assert not any("address_freeform" in columns for columns in written)
    assert sum("features" in columns for columns in written) == 1


def test_train_on_removals_prunes_columns_before_split(wide_copies):
    assert wide_copies(experiments.train_on_removals) == 0


def test_label_cleaning_writes_all_columns_only_to_cleaned_table(
    spark, data_dir, written
):
    assert (
        training.clean_open_labels(spark, data_dir, spec=SINGLE_TREE_SPEC).count() == 20
    )
    assert sum(UNUSED_COLUMN in columns for columns in written) == 1


def test_pseudo_labeling_writes_scoring_set_once(spark, data_dir, written):
    assert (
        scoring.pseudo_label_places(spark, data_dir, spec=SINGLE_TREE_SPEC).count()
        == 10
    )
    assert sum(UNUSED_COLUMN in columns for columns in written) == 1


def test_pseudo_labeling_scans_places_once(spark, data_dir, stored_plans):
    assert (
        scoring.pseudo_label_places(spark, data_dir, spec=SINGLE_TREE_SPEC).count()
        == 10
    )
    assert sum(plan.count("/places.parquet") for plan in stored_plans) == 1


def test_end_to_end_run_writes_feature_vectors_only_for_training(
    spark, tables, written
):
    places = [place(str(n), sources=provider_source("entry")) for n in range(10)]
    input_dir = tables(
        places=places, poi_details=[{"poi_id": "entry"}], city_boxes=[city("town")]
    )
    assert (
        end_to_end.release_to_predictions(
            spark, input_dir, spec=SINGLE_TREE_SPEC
        ).count()
        == 10
    )
    assert sum("features" in columns for columns in written) == 1
