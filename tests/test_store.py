"""Tests for versioned tables, the release store and the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shutterwatch.session import (
    default_settings,
    materialize,
    get_shared_dir,
    get_shuffle_partitions,
    create_local_dataframe,
)
from shutterwatch.sources import folders, releases
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table
from tests.support import (
    get_file_mtimes,
    get_final_plan,
    collect_as_dict,
    place,
    stopped_while_writing,
    write_rows,
)


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def test_reads_latest_all_and_upserted_versions(spark, out_dir):
    table = Store(spark, out_dir).table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(pairs(spark, a=1, b=2))
    table.add(pairs(spark, b=3))
    assert collect_as_dict(table.read(), "key", "value") == {"b": 3}
    assert collect_as_dict(table.read(before=1), "key", "value") == {"a": 1, "b": 2}
    assert collect_as_dict(table.read_upserted(["key"]), "key", "value") == {
        "a": 1,
        "b": 3,
    }
    assert table.read_all().count() == 3


def test_interrupted_write_is_not_committed(spark, out_dir):
    table = Store(spark, out_dir).table("t")
    table.add(pairs(spark, a=1))
    with pytest.raises(InterruptedError), table.new_version() as version_dir:
        pairs(spark, a=2).write.parquet(version_dir)
        raise InterruptedError
    assert collect_as_dict(table.read_all(), "key", "value") == {"a": 1}
    table.add(table.read().withColumn("value", F.col("value") + 10))
    assert collect_as_dict(table.read(), "key", "value") == {"a": 11}


def test_batch_write_is_idempotent(spark, out_dir):
    table = Store(spark, out_dir).table("t")
    for _ in range(2):
        table.add(pairs(spark, a=1), number=4)
    assert table.read_all().count() == 1


def test_compaction_limits_input_file_count(spark, out_dir):
    table = Store(spark, out_dir).table("t")
    file_counts = []
    for batch_id in range(34):
        table.add_batch(
            spark.sql(f"SELECT {batch_id % 5} AS key, {batch_id} AS value"),
            batch_id,
            ["key"],
        )
        file_counts.append(len(table.read_all().inputFiles()))
    assert max(file_counts) <= 7 and file_counts[-1] == 4
    assert collect_as_dict(table.read_upserted(["key"]), "key", "value") == {
        batch_id % 5: batch_id for batch_id in range(34)
    }


def test_upserts_are_resolved_with_one_shuffle_and_one_sort(
    spark, out_dir, monkeypatch
):
    table = Store(spark, out_dir).table("t")
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, path, **options):
        written_dfs.append(writer._df)
        original_write(writer, path, **options)

    def count_shuffles_and_sorts(df):
        plan = get_final_plan(df)
        return plan.count("Exchange "), plan.count("Sort [")

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    for batch_id in range(4):
        table.add_batch(
            spark.range(batch_id, 9).selectExpr(
                "string(id) AS key", f"{batch_id} AS value"
            ),
            batch_id,
            ["key"],
        )
        assert count_shuffles_and_sorts(table.read_upserted(["key"])) == (
            (1, 1) if batch_id < 3 else (0, 0)
        )
    assert count_shuffles_and_sorts(written_dfs[-1]) == (1, 1)
    assert table.read_upserted(["value"]).count() == 4


def test_upserts_handle_nulls_duplicates_and_empty_batches(spark, out_dir):
    table = Store(spark, out_dir).table("t")
    expected = {}
    batches = [
        [("a", 1), ("a", 1), (None, 2), ("", 3)],
        [],
        [("a", None), (None, 4), (None, 4)],
        [],
        [("", None)],
    ]
    for batch_id, batch in enumerate(batches):
        table.add_batch(
            create_local_dataframe(spark, batch, "key string, value int").select(
                "value", "key"
            ),
            batch_id,
            ["key"],
        )
        expected.update(batch)
        assert table.read_upserted(["key"]).columns == ["value", "key"]
        assert collect_as_dict(table.read_upserted(["key"]), "key", "value") == expected


def test_batch_retry_is_idempotent_across_compaction(spark, out_dir):
    table = Store(spark, out_dir).table("t")
    with stopped_while_writing("t", skip=4):
        for batch_id in range(4):
            table.add_batch(spark.range(batch_id, batch_id + 1), batch_id)
    for _ in range(2):
        assert sorted(row.id for row in table.read_all(before=3).collect()) == [0, 1, 2]
        table.add_batch(spark.range(3, 4), 3)
        assert sorted(row.id for row in table.read_all().collect()) == [0, 1, 2, 3]
    assert list(table.versions()) == [3]


def test_partitions_are_replaced_individually_without_deleting_files(spark, out_dir):
    table = Store(spark, out_dir).table("t", "key")
    initial_values = {"": 1, "007": 2, "a/b=c": 3, "emptied": 4}
    table.add(pairs(spark, **initial_values), parts=list(initial_values))
    mtimes_before = get_file_mtimes(out_dir)
    table.add(pairs(spark, **{"007": 20}), parts=["007", "emptied"])
    assert collect_as_dict(table.read_parts(list(initial_values)), "key", "value") == {
        "": 1,
        "007": 20,
        "a/b=c": 3,
    }
    assert mtimes_before.items() <= get_file_mtimes(out_dir).items()


def test_release_store_reads_only_requested_release(spark, tables, out_dir):
    assert releases.get_latest_release(spark, out_dir, default="none") == "none"
    rows = [
        place("a", release="2025-12"),
        place("b", release="2026:01"),
        place("c", release="2025-9"),
    ]
    places_df = read_table(spark, tables(places=rows), "places")
    for _ in range(2):
        releases.publish_releases(places_df, out_dir)
    assert releases.list_releases(spark, out_dir) == ["2025-12", "2025-9", "2026:01"]
    assert collect_as_dict(releases.read_release(spark, out_dir), "id", "release") == {
        "b": "2026:01"
    }
    (input_file,) = releases.read_release(spark, out_dir, "2025-9").inputFiles()
    assert "/release=2025-9/theme=places/type=place/" in input_file
    with pytest.raises(ValueError, match="No release 1999"):
        releases.read_release(spark, out_dir, "1999")


def test_releases_support_plain_and_hive_style_directories(spark, out_dir):
    for release_dir, place_id in (
        ("release/2026-01", "plain"),
        ("release=2025-01", "named"),
    ):
        write_rows(
            f"{out_dir}/{release_dir}/theme=places/type=place/part.parquet",
            "places",
            [place(place_id)],
        )
    assert releases.list_releases(spark, out_dir) == ["2025-01", "2026-01"]
    assert collect_as_dict(releases.read_release(spark, out_dir), "id", "release") == {
        "plain": "2026-01"
    }


def test_published_release_is_spatially_sorted(spark, tables, out_dir):
    rows = [place(str(i), lon=(-100.0, 20.0)[i % 2] + i / 1000) for i in range(40)]
    releases.publish_releases(read_table(spark, tables(places=rows), "places"), out_dir)
    longitudes = [
        row.bbox.xmin for row in releases.read_release(spark, out_dir).collect()
    ]
    assert longitudes == sorted(longitudes)


def test_release_is_not_published_when_write_fails(spark, tables, out_dir):
    places_df = read_table(spark, tables(places=[place("a")]), "places")
    with mock.patch.object(
        folders, "move", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        releases.publish_releases(places_df, out_dir)
    assert releases.list_releases(spark, out_dir) == []
    releases.publish_releases(places_df, out_dir)
    assert collect_as_dict(releases.read_release(spark, out_dir), "id", "release") == {
        "a": "2026-01"
    }


def test_missing_column_raises_unless_optional(spark, tables, tmp_path):
    places_df = read_table(spark, tables(places=[place("a")]), "places")
    places_df.drop("operating_status").write.parquet(f"{tmp_path}/old/places.parquet")
    places_df.drop("sources").write.parquet(f"{tmp_path}/broken/places.parquet")
    assert collect_as_dict(
        read_table(spark, f"{tmp_path}/old", "places"), "id", "operating_status"
    ) == {"a": None}
    with pytest.raises(ValueError, match="lacks required columns: sources"):
        read_table(spark, f"{tmp_path}/broken", "places")


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).glob("*/*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/*")) - paths_before
    assert checkpoint_dir in Store(spark).root


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")


def test_local_shuffle_partitions_use_default_parallelism_unless_configured(
    spark, session_settings
):
    session_settings({"spark.sql.shuffle.partitions": "37"})
    assert get_shuffle_partitions(spark) == 37
    spark.conf.unset("spark.sql.shuffle.partitions")
    assert get_shuffle_partitions(spark) == spark.sparkContext.defaultParallelism
