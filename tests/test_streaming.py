"""Test that streaming results match batch results regardless of batch boundaries, arrival order or failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shutterwatch.models.closure import ModelSpec
from shutterwatch.plans import labeling_sql
from shutterwatch.plans.inputs import load_feature_rows
from shutterwatch.plans.training import load_model
from shutterwatch.sources.store import Store
from shutterwatch.streaming import arrivals, final_tables_sql, places, probes, progress
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    collect_as_dict,
    stopped_while_writing,
    write_rows,
)

# Per job: the input table, the output table where a write failure is injected, and SQL for the expected result.
STREAMS = {
    places.stream_label_places: (
        "places",
        "streamed_labels",
        labeling_sql.PLACE_LABELS,
    ),
    places.stream_release_catalog: (
        "place_history",
        "release_catalog",
        final_tables_sql.RELEASE_CATALOG,
    ),
    probes.stream_url_liveness: (
        "url_probes",
        "url_liveness",
        final_tables_sql.URL_LIVENESS,
    ),
    probes.stream_probe_hours: (
        "url_probes",
        "probe_hours",
        final_tables_sql.PROBE_HOURS,
    ),
    progress.stream_label_progress: (
        "place_labels",
        "label_progress",
        final_tables_sql.LABEL_PROGRESS,
    ),
}


def make_shuffled_batches(data_dir, table_name):
    """Split shuffled rows into uneven batches.

    Add duplicates for every table except place_labels, where they would change the counts.
    """
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(8).shuffle(rows)
    return [
        rows[:70],
        rows[70:100],
        rows[100:] + ([] if table_name == "place_labels" else rows[:20] + rows[-5:]),
    ]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_failed_batch(spark, awkward_dir, out_dir, tmp_path, job):
    input_table, output_table, expected_sql = STREAMS[job]
    first_batch, second_batch, third_batch = make_shuffled_batches(
        awkward_dir, input_table
    )
    options = {"out_dir": out_dir, "inbox": f"{tmp_path}/inbox"}

    write_rows(f"{tmp_path}/inbox/1.parquet", input_table, first_batch)
    job(spark, awkward_dir, **options)
    write_rows(f"{tmp_path}/inbox/2.parquet", input_table, second_batch)
    with stopped_while_writing(output_table):
        job(spark, awkward_dir, **options)
    write_rows(f"{tmp_path}/inbox/3.parquet", input_table, third_batch)
    assert_matches_sql(job(spark, awkward_dir, **options), awkward_dir, expected_sql)
    assert_matches_sql(job(spark, awkward_dir, **options), awkward_dir, expected_sql)


def test_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, out_dir, tmp_path, session_settings
):
    rows = pq.read_table(f"{awkward_dir}/place_labels.parquet").to_pylist()
    inbox = tmp_path / "inbox"
    for file_index in range(12):
        write_rows(
            f"{inbox}/{file_index}.parquet", "place_labels", rows[file_index::12]
        )
    session_settings(
        {
            arrivals.BATCH_BYTES_SETTING: str(
                2 * max(path.stat().st_size for path in inbox.iterdir())
            )
        }
    )
    result_df = progress.stream_label_progress(
        spark, awkward_dir, out_dir=out_dir, inbox=str(inbox)
    )
    assert_matches_sql(result_df, awkward_dir, final_tables_sql.LABEL_PROGRESS)
    assert list(Store(spark, out_dir).table("label_progress_places").versions()) == [
        3,
        4,
        5,
    ]


def test_batch_key_range_is_pushed_down_to_stored_places_scan(
    spark, out_dir, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "10000"})
    table = Store(spark, out_dir).table("places")
    places_df = spark.range(40).selectExpr(
        "concat('c', id % 5) AS city", "concat('p', id) AS place_id", "id"
    )
    for batch_id in range(4):
        table.add_batch(
            places_df.filter(f"id % 4 = {batch_id}"), batch_id, ["city", "place_id"]
        )
    stored_cities = pq.read_table(table.newest_folder())["city"].to_pylist()
    assert len(stored_cities) == 40 and stored_cities == sorted(stored_cities)

    changed_df = progress._filter_to_changed_places(
        table.read_all(), places_df.filter("id IN (12, 22)")
    )
    assert "GreaterThanOrEqual(city,c2), LessThanOrEqual(city,c2)" in get_final_plan(
        changed_df
    )
    assert collect_as_dict(changed_df, "place_id", "city") == {"p12": "c2", "p22": "c2"}
    assert progress._filter_to_changed_places(
        table.read_all(), places_df.limit(0)
    ).isEmpty()


def test_stored_table_is_replayed_in_multiple_batches(spark, awkward_dir, out_dir):
    probes.stream_url_liveness(spark, awkward_dir, out_dir=out_dir)
    assert list(Store(spark, out_dir).table("url_liveness").versions()) == [0, 1, 2]


@pytest.mark.parametrize(
    "job", [places.stream_release_catalog, places.stream_label_places]
)
def test_stored_table_is_staged_without_shuffle(
    spark, awkward_dir, out_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, path, **options):
        if "/inbox/" in path:
            plans.append(get_final_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    _, output_table, expected_sql = STREAMS[job]
    assert_matches_sql(
        job(spark, awkward_dir, out_dir=out_dir), awkward_dir, expected_sql
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert (
        Store(spark, out_dir).table(output_table).next_number()
        >= arrivals.REPLAY_BATCHES
    )


def test_deduplicates_high_volume_of_repeated_probes(spark, tables):
    duplicates = [
        {"probe_id": 1, "url": "https://chain.example", "http_status": 200}
    ] * 30_000
    data_dir = tables(
        url_probes=[*duplicates, {"probe_id": 2, "url": "https://chain.example"}]
    )
    liveness = collect_as_dict(
        probes.stream_url_liveness(spark, data_dir),
        "url",
        "alive",
        "n_probes",
        "n_dead",
    )
    assert liveness == {"https://chain.example": (False, 2, 1)}


def test_probe_hours_use_utc_regardless_of_session_timezone(
    spark, awkward_dir, session_settings
):
    session_settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(
        probes.stream_probe_hours(spark, awkward_dir),
        awkward_dir,
        final_tables_sql.PROBE_HOURS,
    )


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, awkward_dir, out_dir
):
    options = {"out_dir": out_dir, "spec": ModelSpec(max_trees=5)}
    with stopped_while_writing("streamed_scores", skip=1):
        places.stream_score_places(spark, awkward_dir, **options)
    streaming_scores = collect_as_dict(
        places.stream_score_places(spark, awkward_dir, **options), "id", "p_closed"
    )
    store = Store(spark, out_dir)
    assert len(store.table(places.STREAM_MODEL).versions()) == 1
    batch_scores_df = load_model(store, places.STREAM_MODEL).score(
        load_feature_rows(store, awkward_dir)
    )
    assert streaming_scores == collect_as_dict(batch_scores_df, "id", "p_closed")
