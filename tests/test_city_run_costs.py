"""Test that the release-to-features stages avoid redundant computation and shuffles. All rows are synthetic."""

import random
import re

import pytest

from shutterwatch.functions.geo import with_point_coordinates
from shutterwatch.operators import matching
from shutterwatch.plans import end_to_end
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table
from tests.support import city, get_final_plan, collect_as_dict, place, records


@pytest.fixture(scope="module")
def data_dir(tables):
    choice = random.Random(7).choice
    names = ["Tide Inn", "Tide Bar", "Moss", " ", None]
    phones = ["555", "556", None]
    websites = ["a.example", None]
    distances_m = [0.0, 5.0, 5.0, 60.0, 100.0, 400.0, float("nan"), None]

    def make_candidate(index):
        attributes = {
            "name": choice(names),
            "tel": choice(phones),
            "website": choice(websites),
            "distance": choice(distances_m),
        }
        return choice([None, *[{"poi_id": str(index), **attributes}] * 9])

    places, searches = [], []
    for n in range(400):
        search_params = {"lat": 10 + n / 512, "lon": 20.5, "name": choice(names[:-1])}
        places.append(
            place(
                str(n),
                **search_params,
                phones=[choice(phones)],
                websites=[choice(websites)],
            )
        )
        searches.append(
            {
                "search_id": n,
                **search_params,
                "candidates": [*map(make_candidate, range(n % 6))] if n else None,
            }
        )
    boxes = [
        city(f"town {n}", xmin=10.0 * n, xmax=10.0 * n + 1) for n in range(-10, 10)
    ]
    return tables(
        places=places, poi_searches=searches, city_boxes=[*boxes, city("around")]
    )


def test_stored_coordinates_are_not_decoded_again(spark, data_dir, out_dir):
    places_df = read_table(spark, data_dir, "places")
    match_keys_df = matching.extract_match_keys(
        Store(spark, out_dir).table("located").write(with_point_coordinates(places_df))
    )
    assert records(match_keys_df.sort("place_id")) == records(
        matching.extract_match_keys(places_df).sort("place_id")
    )
    assert "geometry" not in get_final_plan(match_keys_df)


def test_pruning_drops_only_candidates_below_best_score(spark, data_dir):
    places_df, searches_df = (
        read_table(spark, data_dir, name) for name in ("places", "poi_searches")
    )
    candidates_df = matching.with_captured_candidates(
        matching.extract_match_keys(places_df), searches_df
    )
    all_by_place, retained_by_place = (
        collect_as_dict(
            matching.score_candidates(candidates_df, prune), "place_id", "candidates"
        )
        for prune in (False, True)
    )
    n_pruned = 0
    for place_id, candidates in all_by_place.items():
        candidates, retained = candidates or [], retained_by_place[place_id] or []
        pruned = [candidate for candidate in candidates if candidate not in retained]
        assert len(retained) + len(pruned) == len(candidates)
        assert all(
            candidate["score"] + 1e-8 < max(other["score"] for other in retained)
            for candidate in pruned
        )
        n_pruned += len(pruned)
    assert n_pruned > 50


def test_processed_places_are_shuffled_only_by_id(spark, data_dir, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    features_df = end_to_end._assemble_dataset(Store(spark), data_dir, "2026-02-01")
    assert sorted(features_df.select("id", "city").collect()) == sorted(
        (str(n), "around") for n in range(400)
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*city", get_final_plan(features_df)
    )
