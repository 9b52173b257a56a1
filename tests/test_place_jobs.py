"""Tests for the options, cached outputs and restart behaviour of the place and release jobs."""

from functools import partial

import pytest

from shutterwatch.operators.boxes import find_places_near
from shutterwatch.operators.history import compute_turnover
from shutterwatch.plans import places, releases, releases_sql
from shutterwatch.session import create_local_dataframe
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table
from tests.support import (
    city,
    get_file_mtimes,
    get_final_plan,
    collect_as_dict,
    place,
    records,
    run_sql,
    stopped_while_writing,
    utc,
)

CITIES = [city("west"), city("east", 30.0, 31.0), city("deserted", 40.0, 41.0)]


def make_two_city_places(name, release="2026-01"):
    return [
        place(key, lon=lon, name=name, release=release)
        for key, lon in (("w1", 20.5), ("w2", 21.0), ("e1", 30.0))
    ]


def test_refetch_overwrites_only_fetched_city_partitions(spark, tables, out_dir):
    data_dir = tables(
        places=make_two_city_places("new"),
        place_history=make_two_city_places("old", "2025-01"),
        city_boxes=CITIES,
    )
    places.fetch_city_places(spark, data_dir, out_dir=out_dir, release="2025-01")
    fetched_df = places.fetch_city_places(
        spark, data_dir, out_dir=out_dir, cities=["east"]
    )
    assert collect_as_dict(fetched_df, "id", "name") == {"e1": "new"}
    stored_df = (
        Store(spark, out_dir)
        .table(places.RAW_BY_CITY, "city")
        .read_parts(["west", "east"])
    )
    assert collect_as_dict(stored_df, "id", "release") == {
        "w1": "2025-01",
        "w2": "2025-01",
        "e1": "2026-01",
    }
    assert {"sources", "addresses", "bbox", "lon", "lat"} <= set(stored_df.columns)
    release_store_df = places.fetch_city_places(
        spark, tables(city_boxes=CITIES), release_store=f"{out_dir}/releases"
    )
    assert collect_as_dict(release_store_df, "id", "name") == {
        "w1": "new",
        "w2": "new",
        "e1": "new",
    }


def test_city_without_bbox_is_rejected(spark, tables):
    with pytest.raises(ValueError, match="No box is known for: atlantis"):
        places.process_city_places(
            spark, tables(city_boxes=CITIES), cities=["west", "atlantis"]
        )


def test_cached_output_is_reused_unless_cache_is_disabled(spark, tables, out_dir):
    def process_and_count(data_dir, **options):
        return collect_as_dict(
            places.process_city_places(spark, data_dir, out_dir=out_dir, **options),
            "city",
            "n_places",
        )

    assert process_and_count(
        tables(places=make_two_city_places("a"), city_boxes=CITIES)
    ) == {"west": 2, "east": 1}
    mtimes_before = get_file_mtimes(out_dir)
    subset_dir = tables(places=make_two_city_places("a")[:1], city_boxes=CITIES)
    assert process_and_count(subset_dir) == {"west": 2, "east": 1}
    assert get_file_mtimes(out_dir) == mtimes_before
    assert process_and_count(subset_dir, use_cache=False) == {"west": 1}


def test_refetch_invalidates_processed_partition_of_fetched_city_only(
    spark, tables, out_dir
):
    history = [place("w1", release="2025-01"), place("e0", lon=30.5, release="2025-01")]
    data_dir = tables(
        places=make_two_city_places("new"), place_history=history, city_boxes=CITIES
    )
    for options, n_west in (({"release": "2025-01"}, 1), ({"cities": ["west"]}, 2)):
        places.fetch_city_places(spark, data_dir, out_dir=out_dir, **options)
        report_df = places.process_city_places(spark, data_dir, out_dir=out_dir)
        assert collect_as_dict(report_df, "city", "n_places") == {
            "west": n_west,
            "east": 1,
        }
    processed_mtimes = get_file_mtimes(f"{out_dir}/{places.PROCESSED_BY_CITY}")
    assert (
        len(
            {
                path.parent
                for path in processed_mtimes
                if path.parent.name == "city=east"
            }
        )
        == 1
    )


def test_area_queries_accept_release_option(spark, tables, out_dir):
    request = {"request_id": 1, "lat": 10.5, "lon": 20.5}
    data_dir = tables(
        places=[place("new")],
        place_history=[place("old", release="2025-01")],
        radius_requests=[request],
    )
    places.fetch_city_places(spark, data_dir, out_dir=out_dir)
    query_bbox = partial(places.places_in_box, box=(20, 21, 10, 11))
    for job in (query_bbox, places.places_near_points, places.places_within_radius):
        assert [
            row.id for row in job(spark, data_dir, release="2025-01").collect()
        ] == ["old"]
    assert [
        row.id
        for row in query_bbox(
            spark, "no tables", release_store=f"{out_dir}/releases"
        ).collect()
    ] == ["new"]
    with pytest.raises(ValueError, match="No release 1999"):
        query_bbox(spark, data_dir, release="1999")


def test_area_turnover_across_selected_releases(spark, tables, out_dir):
    history = [place(key, release="r1") for key in ("stays", "moves", "returns")]
    history += [place("stays", release="r2"), place("moves", lon=50.0, release="r2")]
    data_dir = tables(
        places=[place(key, release="r3") for key in ("stays", "returns", "opens")],
        place_history=history,
    )

    def collect_turnover(**options):
        turnover_df = places.area_turnover(
            spark, data_dir, out_dir=out_dir, box=(20, 21, 10, 11), **options
        )
        return collect_as_dict(
            turnover_df, "release", "n_places", "n_added", "n_removed", "removal_rate"
        )

    assert collect_turnover() == {
        "r1": (3, None, None, None),
        "r2": (1, 0, 2, 2 / 3),
        "r3": (3, 2, 0, 0),
    }
    assert collect_turnover(releases=["r3", "r1"]) == {
        "r1": (3, None, None, None),
        "r3": (3, 1, 1, 1 / 3),
    }
    assert (
        Store(spark, out_dir).table("area_places").read().filter("lon = 20.5").count()
        == 6
    )


def test_turnover_scans_area_places_once(spark, tiny_dir, out_dir, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "10000"})
    assert (
        get_final_plan(places.area_turnover(spark, tiny_dir, out_dir=out_dir)).count(
            "/area_places/"
        )
        == 1
    )


@pytest.mark.parametrize(
    "expected",
    [
        {"r1": (4, None, None, None), "r2": (4, 1, 1, 1 / 3), "r3": (0, 0, 3, 1)},
        {"r0": (0, None, None, None), "r2": (4, 3, 0, None)},
        {"r1": (4, None, None, None)},
        {},
    ],
)
def test_turnover_counts_all_rows_but_deduplicates_changes(spark, expected):
    ids_by_release = {
        "r1": ["twice", "twice", "goes", None],
        "r2": ["twice", "comes", "comes", None],
    }
    rows = [
        (area, key, release)
        for area in (1, None)
        for release, keys in ids_by_release.items()
        for key in keys
    ]
    area_places_df = create_local_dataframe(
        spark, [*rows, (1, "undated", None)], "area bigint, id string, release string"
    )
    turnover_df = compute_turnover(
        create_local_dataframe(spark, [(1,), (2,), (2,)], "area bigint"),
        area_places_df,
        "area",
        list(expected),
    )
    assert (
        collect_as_dict(
            turnover_df.filter("area = 1"),
            "release",
            "n_places",
            "n_added",
            "n_removed",
            "removal_rate",
        )
        == expected
    )
    assert [row.n_places for row in turnover_df.filter("area = 2").collect()] == [
        0
    ] * 2 * len(expected)


def test_restarted_city_run_builds_only_missing_partitions(spark, tables, out_dir):
    data_dir = tables(places=make_two_city_places("a"), city_boxes=CITIES)
    places.process_city_places(spark, data_dir, out_dir=out_dir, cities=["east"])
    with stopped_while_writing(places.PROCESSED_BY_CITY):
        places.process_city_places(spark, data_dir, out_dir=out_dir)
    raw_mtimes = get_file_mtimes(f"{out_dir}/{places.RAW_BY_CITY}")
    report_df = places.process_city_places(spark, data_dir, out_dir=out_dir)
    assert collect_as_dict(report_df, "city", "n_places") == {"west": 2, "east": 1}
    assert get_file_mtimes(f"{out_dir}/{places.RAW_BY_CITY}") == raw_mtimes
    assert (
        len(
            {
                path.parent
                for path in get_file_mtimes(out_dir)
                if path.parent.name == "city=east"
            }
        )
        == 2
    )


def test_run_with_limit_does_not_write_processed_table(spark, tables, out_dir):
    data_dir = tables(places=make_two_city_places("a"), city_boxes=CITIES)
    report_df = places.process_city_places(spark, data_dir, out_dir=out_dir, limit=1)
    assert collect_as_dict(report_df, "city", "n_places") == {"west": 1, "east": 1}
    assert not Store(spark, out_dir).table(places.PROCESSED_BY_CITY).exists()


def test_process_places_returns_expected_values_for_edge_cases(spark, tables):
    sources = [
        {"dataset": "b", "update_time": "2024-01-01T23:00:00-02:00"},
        None,
        {"dataset": "a", "update_time": "2024-01-02"},
        {"dataset": "b", "update_time": "soon"},
    ]
    addresses = [None, {"freeform": "1 St"}]
    edge_case_place = place(
        "p",
        name=" 🍜 ",
        websites=[None, "x"],
        phones=[None],
        addresses=addresses,
        sources=sources,
    )
    (row,) = records(
        places.process_places(
            spark, tables(places=[edge_case_place]), as_of="2024-01-04"
        )
    )
    expected = {
        "name_len": 3,
        "website": "x",
        "website_count": 2,
        "phone": "",
        "has_phone": 1,
        "has_address": 0,
        "confidence": 0.0,
        "category_alternates": [],
        "source_datasets": ["a", "b"],
        "source_count": 4,
        "last_update": utc(2024, 1, 2, 1),
        "days_since_update": 1,
        "operating_status": "unknown",
    }
    assert len(row) == 34
    assert {name: row[name] for name in expected} == expected


def test_bbox_query_supports_limit_and_all_fields(spark, tables):
    data_dir = tables(places=make_two_city_places("a"))
    result_df = places.places_in_box(
        spark, data_dir, box=(20, 30, 10, 11), limit=2, all_fields=True
    )
    assert collect_as_dict(result_df, "id", "lon") == {"e1": 30.0, "w1": 20.5}
    assert "sources" in result_df.columns


def test_find_places_near_includes_bbox_corners(spark, tables):
    rows = [
        place("corner", 60.004, 10.008),
        place("north", 60.005, 10.0),
        place("east", 60.0, 10.01),
    ]
    raw_df = read_table(spark, tables(places=rows), "places")
    assert list(
        collect_as_dict(find_places_near(raw_df, 60, 10, all_fields=False), "id", "lat")
    ) == ["corner"]
    with pytest.raises(ValueError, match="latitude 89"):
        find_places_near(raw_df, 89, 10)


def test_invalid_requests_are_reported(spark, tables, out_dir):
    valid = {"lat": 10.5, "lon": 20.5}
    requests = [
        valid,
        valid | {"lat": 86.0},
        valid | {"lon": None},
        valid | {"radius_m": -1.0},
    ]
    data_dir = tables(
        places=[place("a")],
        radius_requests=[{"request_id": n, **row} for n, row in enumerate(requests)],
    )
    assert collect_as_dict(
        places.places_near_points(spark, data_dir, out_dir=out_dir), "request_id", "id"
    ) == {0: "a"}
    assert set(
        collect_as_dict(
            Store(spark, out_dir).read_report("rejected_requests"),
            "request_id",
            "problem",
        )
    ) == {1, 2, 3}


def test_change_log_can_be_recomputed_for_one_release(spark, tables, out_dir):
    history = [
        place("back", release="r1"),
        place("gone", release="r1"),
        place("gone", release="r2"),
    ]
    initial_dir = tables(places=[place("back", release="r3")], place_history=history)
    releases.release_change_log(spark, initial_dir, out_dir=out_dir)
    mtimes_before = get_file_mtimes(out_dir)
    corrected_dir = tables(
        places=[place("back", release="r3"), place("gone", release="r3")],
        place_history=history,
    )
    recomputed_df = releases.release_change_log(
        spark, corrected_dir, out_dir=out_dir, release="r3"
    )
    assert collect_as_dict(recomputed_df, "id", "change") == {
        "back": "added",
        "gone": "kept",
    }
    change_log = Store(spark, out_dir).table("change_log", "release")
    assert collect_as_dict(change_log.read_parts(["r2"]), "id", "change") == {
        "back": "removed",
        "gone": "kept",
    }
    assert mtimes_before.items() <= get_file_mtimes(out_dir).items()


def test_merge_is_atomic_and_idempotent(spark, tables, out_dir):
    history = [
        place(key, name="old", release="2025-01") for key in ("same", "renamed", "gone")
    ]
    current = [
        place("same", name="old"),
        place("renamed", name="Old"),
        place("new", name="new"),
    ]
    data_dir = tables(places=current, place_history=history)
    table = Store(spark, out_dir).table("merged_places")
    with stopped_while_writing("merged_places", skip=1):
        releases.merge_release_update(spark, data_dir, out_dir=out_dir)
    assert collect_as_dict(table.read(), "id", "name") == {
        "same": "old",
        "renamed": "old",
        "gone": "old",
    }

    actions = collect_as_dict(
        releases.merge_release_update(spark, data_dir, out_dir=out_dir), "id", "action"
    )
    assert actions == {
        "same": "unchanged",
        "renamed": "updated",
        "gone": "retired",
        "new": "inserted",
    }
    assert collect_as_dict(table.read().filter("retired"), "id", "name") == {
        "gone": "old"
    }
    mtimes_after_merge = get_file_mtimes(out_dir)
    releases.merge_release_update(spark, data_dir, out_dir=out_dir)
    assert get_file_mtimes(out_dir) == mtimes_after_merge

    releases.merge_release_update(
        spark, tables(places=[*current, place("gone", name="old")]), out_dir=out_dir
    )
    assert table.read().filter("retired").isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_staleness_quantile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = run_sql(data_dir, releases_sql.RECORD_AGES).to_pylist()
    ages_by_group = {(r["release"], r["category_primary"]): r["ages"] for r in groups}
    for row in records(releases.approx_staleness_quantiles(spark, data_dir)):
        ages = ages_by_group.pop((row["release"], row["category_primary"]))
        assert row["n_rows"] == len(ages)
        for percent in (25, 50, 75, 90):
            n_below = ages.index(row[f"p{percent}"])
            n_equal = ages.count(row[f"p{percent}"])
            assert n_below <= (percent + 1) / 100 * len(ages)
            assert n_below + n_equal >= (percent - 1) / 100 * len(ages)
    assert not ages_by_group
