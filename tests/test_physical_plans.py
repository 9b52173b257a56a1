"""Tests for the plan properties the jobs need to scale: predicate pushdown, column pruning and skew join handling."""

import re

import pytest
from pyspark.sql import functions as F

from shutterwatch.operators.boxes import join_places_to_cities, select_cities
from shutterwatch.operators.flatten import flatten_places
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.matching import label_from_searches, extract_match_keys
from shutterwatch.plans import (
    baseline,
    geography,
    labeling,
    places,
    releases,
    snapshots,
)
from shutterwatch.sources.tables import read_table
from tests.support import get_final_plan


@pytest.fixture(autouse=True)
def whole_plans(session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "10000"})


def extract_read_schemas(plan):
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


def test_bbox_filters_are_pushed_down_to_parquet_scan(spark, tiny_dir):
    two_cities_df = select_cities(
        read_table(spark, tiny_dir, "city_boxes"), ["sf", "nyc"]
    )
    city_places_df = join_places_to_cities(
        read_table(spark, tiny_dir, "places"), two_cities_df
    )
    for df in (places.places_in_box(spark, tiny_dir), city_places_df):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(bbox.xmax,-122.52\)",
            get_final_plan(df),
        )


def test_coordinate_ranges_are_pushed_down_when_joining_all_cities(spark, tiny_dir):
    boxes_df = read_table(spark, tiny_dir, "city_boxes")
    plan = get_final_plan(
        join_places_to_cities(read_table(spark, tiny_dir, "places"), boxes_df)
    )
    assert boxes_df.count() > 100
    assert len(re.findall(r"GreaterThanOrEqual\(bbox.xmax,", plan)) == 16


def test_flattening_uses_no_shuffles_or_python_udfs(spark, tiny_dir):
    flattened_df = flatten_places(read_table(spark, tiny_dir, "places"))
    for df in (flattened_df, snapshots.snapshot_feature_table(spark, tiny_dir)):
        assert not re.search("Exchange|Python", get_final_plan(df))


def test_each_json_column_is_parsed_once(spark, tiny_dir, session_settings):
    session_settings({"spark.sql.debug.maxToStringFields": "1000"})
    assert (
        get_final_plan(snapshots.snapshot_feature_table(spark, tiny_dir)).count(
            "parseJson"
        )
        == 18
    )


@pytest.mark.parametrize("captured_only", [False, True])
def test_labeling_prunes_columns_and_evaluates_scoring_udf_once(
    spark, tiny_dir, captured_only
):
    raw_df, details_df, searches_df = (
        read_table(spark, tiny_dir, name)
        for name in ("places", "poi_details", "poi_searches")
    )
    plan = get_final_plan(
        label_from_searches(
            extract_match_keys(raw_df),
            details_df,
            searches_df,
            captured_only=captured_only,
        )
    )
    assert len(extract_read_schemas(plan)) == 4
    assert sum("names" in schema for schema in extract_read_schemas(plan)) == 1
    assert not re.search(
        "addresses|update_time|bbox|categories", " ".join(extract_read_schemas(plan))
    )
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (baseline.threshold_sweep, "names|sources|geometry"),
        (labeling.labeling_workload, "names|geometry|update_time"),
        (releases.release_field_deltas, "geometry|update_time|record_id|postcode"),
        (releases.category_removal_rates, "alternate|sources|geometry"),
        (releases.approx_staleness_quantiles, "record_id|dataset|alternate"),
        (snapshots.snapshot_class_weights, "names|confidence"),
    ],
)
def test_jobs_read_only_required_fields(spark, tiny_dir, job, unread):
    assert not re.search(
        unread, " ".join(extract_read_schemas(get_final_plan(job(spark, tiny_dir))))
    )


@pytest.mark.parametrize(
    "job",
    [
        labeling.nearest_poi_candidates,
        labeling.labeling_workload,
        labeling.label_drift,
        geography.place_density,
    ],
)
def test_no_forced_broadcast_cartesian_join_or_single_partition(
    spark, tiny_dir, session_settings, job
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", get_final_plan(job(spark, tiny_dir))
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_lookup_triggers_skew_optimization_unlike_plain_join(
    spark, session_settings, how
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "md5(string(id)) AS id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = (
        spark.range(200_000).groupBy((F.col("id") % 90_000).alias("key")).count()
    )
    assert "skew=true" not in get_final_plan(skewed_df.join(lookup_df, "key", how))
    assert "skew=true" in get_final_plan(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    )
