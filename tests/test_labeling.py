"""Tests for each matching rule, and for the options and restart behaviour of the labelling jobs."""

import pytest

from shutterwatch.operators.matching import DATASET_CONF_KEY
from shutterwatch.plans import labeling, training_data
from shutterwatch.plans.inputs import LABELS, label_table
from shutterwatch.sources.store import Store
from tests.support import (
    city,
    get_file_mtimes,
    collect_as_dict,
    label_row,
    place,
    provider_source,
    records,
    stopped_while_writing,
)

ENTRIES = [
    {"poi_id": "open", "date_closed": "", "unresolved_flags": [None, "Closed"]},
    {"poi_id": "closed", "date_closed": "2024-05-01", "unresolved_flags": ["closed"]},
    {"poi_id": "reported", "unresolved_flags": [None, "closed"]},
]


def candidate(poi_id="open", name="abcd", distance=10.0, **fields):
    return {"poi_id": poi_id, "name": name, "distance": distance, **fields}


# (search candidates, expected match status, expected label) for a place named "abcd". Phone numbers are fictitious.
SEARCH_CASES = {
    "plain": ([candidate("reported")], "search_match", "suspected_closed"),
    "at the distance limit": ([candidate(distance=100.0)], "search_match", "open"),
    "too far": ([candidate(distance=100.01)], "search_rejected_distance", None),
    "no distance": ([candidate(distance=None)], "search_rejected_distance", None),
    "at the name limit": ([candidate(name="abxy")], "search_match", "open"),
    "other name": ([candidate(name="axyz")], "search_rejected_name_similarity", None),
    "first of equals": (
        [None, candidate("closed"), candidate("open")],
        "search_match",
        "closed",
    ),
    "phone decides": (
        [candidate("closed"), candidate("open", tel="5550100")],
        "search_match",
        "open",
    ),
    "no second choice": (
        [candidate(distance=200.0), candidate(name="abxy", distance=99.0)],
        "search_rejected_distance",
        None,
    ),
    "id under another key": ([candidate("", id="closed")], "search_match", "closed"),
    "winner without id": ([candidate(None)], "search_match", None),
    "winner not captured": ([candidate("unknown")], "search_match", None),
    "empty answer": ([], "search_not_found", None),
}


@pytest.fixture
def cases(tables):
    places = [
        place(key, lat=10 + n / 100, name="abcd", phones=["555-0100"])
        for n, key in enumerate(SEARCH_CASES)
    ]
    places += [
        place("never searched", name="other"),
        place("by id", lat=10.0, name="abcd", sources=provider_source("closed")),
        place("dangling id", lon=50.0, sources=provider_source("unknown")),
        place(
            "second id",
            lat=10.0,
            name="abcd",
            sources=provider_source("") + provider_source("closed"),
        ),
    ]
    searches = [
        {
            "search_id": n,
            "lat": round(10 + n / 100, 5),
            "lon": 20.5,
            "name": "abcd",
            "candidates": candidates,
        }
        for n, (candidates, _, _) in enumerate(SEARCH_CASES.values())
    ]
    stale_search = searches[0] | {"search_id": -1, "candidates": [candidate("open")]}
    cached_searches = [*searches, stale_search]
    return {
        "places": places,
        "poi_details": ENTRIES,
        "poi_searches": cached_searches,
        "city_boxes": [city("town")],
    }


def test_assigns_match_status_and_label_for_each_case(spark, tables, cases, out_dir):
    expected = {
        key: (status, label) for key, (_, status, label) in SEARCH_CASES.items()
    } | {
        "never searched": ("search_not_found", None),
        "by id": ("direct_match", "closed"),
        "dangling id": ("id_not_found", None),
        "second id": ("search_match", "suspected_closed"),
    }
    labels_df = labeling.label_places(spark, tables(**cases), out_dir=out_dir)
    assert collect_as_dict(labels_df, "place_id", "match_status", "label") == expected
    counts = collect_as_dict(
        Store(spark, out_dir).read_report("label_counts"), "label", "n_rows"
    )
    assert counts == {None: 9, "open": 3, "closed": 3, "suspected_closed": 2}


def test_provider_dataset_is_read_from_session_config(spark, tables, session_settings):
    sources = [*provider_source("open"), {"dataset": "Register", "record_id": "closed"}]
    data_dir = tables(places=[place("a", sources=sources)], poi_details=ENTRIES)
    session_settings({DATASET_CONF_KEY: "Register"})
    assert collect_as_dict(
        labeling.label_places(spark, data_dir), "place_id", "label"
    ) == {"a": "closed"}


def test_cache_only_skips_cache_misses(spark, tables, cases, out_dir):
    labels = collect_as_dict(
        labeling.label_places_cache_only(spark, tables(**cases), out_dir=out_dir),
        "place_id",
        "label",
    )
    skipped_ids = {row["id"] for row in cases["places"]} - set(labels)
    assert skipped_ids == {"never searched", "dangling id", "winner not captured"}
    assert records(Store(spark, out_dir).read_report("label_coverage")) == [
        {"n_labeled": 14, "n_skipped": 3}
    ]


def test_limit_selects_first_places_in_city_queue(spark, tables, cases):
    data_dir = tables(**cases)
    labels_df = labeling.label_places(spark, data_dir, city="town", limit=2)
    assert set(collect_as_dict(labels_df, "place_id", "label")) == {
        "by id",
        "at the distance limit",
    }
    queue_df = labeling.labeling_work_queue(spark, data_dir, start=1, limit=3)
    assert collect_as_dict(queue_df, "id", "calls_so_far") == {
        "at the distance limit": 3,
        "at the name limit": 5,
    }


@pytest.mark.parametrize(("options", "saves"), [({}, 1), ({"places_per_save": 5}, 3)])
def test_restart_skips_already_processed_places(
    spark, tables, cases, out_dir, options, saves
):
    with stopped_while_writing(LABELS, skip=saves):
        labeling.label_places(spark, tables(**cases), out_dir=out_dir, **options)
    saved_labels = collect_as_dict(
        label_table(Store(spark, out_dir)).read_all(), "place_id", "label"
    )
    assert any(saved_labels.values())
    places_only_dir = tables(places=cases["places"])
    labels = collect_as_dict(
        labeling.label_places(spark, places_only_dir, out_dir=out_dir),
        "place_id",
        "label",
    )
    assert len(saved_labels) < len(labels)
    assert labels == {row["id"]: None for row in cases["places"]} | saved_labels


@pytest.mark.parametrize(
    ("chosen", "cities"), [("town", {"a": "town"}), (None, {"a": "town", "b": "other"})]
)
def test_training_set_uses_labeling_output(spark, tables, out_dir, chosen, cities):
    longitudes = {"a": 20.5, "b": 30.5, "in no city": 50.0}
    data_dir = tables(
        places=[
            place(key, lon=lon, sources=provider_source("closed"))
            for key, lon in longitudes.items()
        ],
        poi_details=ENTRIES,
        city_boxes=[city("town"), city("other", 30.0, 31.0)],
    )
    labeling.label_places(spark, data_dir, out_dir=out_dir, city=chosen)
    training_df = training_data.assemble_training_set(spark, data_dir, out_dir=out_dir)
    assert collect_as_dict(training_df, "id", "city", "y") == {
        key: (name, 1) for key, name in cities.items()
    }


def test_onboarding_labels_only_new_cities_and_resumes_after_interruption(
    spark, tables, out_dir
):
    longitudes = {"labelled": 20.2, "unfinished": 20.3, "shared": 20.9, "new": 21.5}
    data_dir = tables(
        places=[
            place(key, lon=lon, sources=provider_source("closed"))
            for key, lon in longitudes.items()
        ],
        poi_details=ENTRIES,
        city_boxes=[city("town"), city("newport", 20.8, 22.0)],
        place_labels=[
            label_row(1, "labelled", None),
            label_row(2, "labelled"),
            label_row(3, "shared"),
        ],
    )
    with stopped_while_writing(LABELS, skip=1):
        labeling.onboard_cities(spark, data_dir, out_dir=out_dir)
    expected = {
        "labelled": ("town", "stored", 0),
        "shared": ("newport", "new", 1),
        "new": ("newport", "new", 1),
    }
    assert (
        collect_as_dict(
            labeling.onboard_cities(spark, data_dir, out_dir=out_dir),
            "id",
            "city",
            "origin",
            "y",
        )
        == expected
    )
    mtimes_before = get_file_mtimes(f"{out_dir}/{LABELS}")
    assert (
        collect_as_dict(
            labeling.onboard_cities(spark, data_dir, out_dir=out_dir),
            "id",
            "city",
            "origin",
            "y",
        )
        == expected
    )
    assert get_file_mtimes(f"{out_dir}/{LABELS}") == mtimes_before
    assert collect_as_dict(
        Store(spark, out_dir).read_report("rows_per_city"), "city", "n_rows"
    ) == {"town": 1, "newport": 2}


def test_resume_preserves_checkpoint_labels_and_populates_training_set(
    spark, tables, cases, out_dir
):
    checkpoint = [
        label_row(2, "by id", "closed"),
        label_row(1, "by id", "open"),
        label_row(3, "gone", None, "boxless"),
    ]
    data_dir = tables(**cases, place_labels=checkpoint)
    with stopped_while_writing(LABELS, skip=1):
        labeling.label_places_resume(spark, data_dir, out_dir=out_dir)
    labels = collect_as_dict(
        labeling.label_places_resume(spark, data_dir, out_dir=out_dir),
        "place_id",
        "label",
        "origin",
    )
    assert len(labels) == len(cases["places"])
    assert (labels["by id"], labels["gone"]) == (
        ("open", "checkpoint"),
        (None, "checkpoint"),
    )
    assert labels["first of equals"] == ("closed", "new")

    mtimes_before = get_file_mtimes(out_dir)
    rerun_df = labeling.label_places_resume(spark, data_dir, out_dir=out_dir)
    assert collect_as_dict(rerun_df, "place_id", "label", "origin") == labels
    assert get_file_mtimes(out_dir) == mtimes_before

    assert collect_as_dict(
        labeling.labeling_workload(spark, data_dir, out_dir=out_dir),
        "city",
        "calls_needed",
    ) == {"town": 0}
    training_by_id = collect_as_dict(
        training_data.assemble_training_set(spark, data_dir, out_dir=out_dir),
        "id",
        "y",
        "weight",
    )
    assert training_by_id["by id"] == (0, 1.0)
    assert training_by_id["first of equals"] == (
        1,
        pytest.approx(0.5 + 0.5 * (0.4 * 0.9 + 0.4)),
    )


def test_cities_without_labels_are_reported(spark, tables, out_dir):
    data_dir = tables(
        places=[place("a")],
        city_boxes=[city("town"), city("twin")],
        place_labels=[label_row(1, "a")],
    )
    labeling.city_label_summary(spark, data_dir, out_dir=out_dir)
    assert collect_as_dict(
        Store(spark, out_dir).read_report("cities_without_labels"), "city", "n_places"
    ) == {"twin": 1}


def test_assemble_training_set_raises_without_labels(spark, tables):
    with pytest.raises(ValueError, match="No city has labels"):
        training_data.assemble_training_set(spark, tables(places=[place("a")]))
