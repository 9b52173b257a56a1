"""Smoke tests for the jobs discovered by the CLI, run on minimal inputs."""

import re

import pytest

from shutterwatch import cli
from tests.support import city, collect_as_dict, label_row, place, provider_source

JOBS = cli.discover_jobs()
EMPTY_INPUT_ERROR_PATTERN = "No city has labels|no labelled|No release at all"


@pytest.fixture(scope="module")
def empty_dir(tables):
    return tables()


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if "spec" in (job.__kwdefaults__ or {})]
)
def test_model_jobs_handle_minimal_single_class_input(
    spark, tables, run_with_other_cases, name
):
    ids = list("abcdef")
    data_dir = tables(
        places=[place(key, sources=provider_source("entry")) for key in ids],
        place_history=[place(key, release="2025-01") for key in ids],
        place_labels=[label_row(n, key) for n, key in enumerate(ids[:4])],
        poi_details=[{"poi_id": "entry"}],
        city_boxes=[city("town")],
    )
    for row in run_with_other_cases(lambda name: JOBS[name](spark, data_dir).collect()):
        assert 0 <= row.asDict().get("p_closed", 0) < 0.5


def test_cli_derives_options_from_job_signature():
    parse_args = cli.build_parser(JOBS).parse_args
    args = parse_args(
        "process_city_places data --cities sf nyc --limit 5 --no-use-cache".split()
    )
    assert (args.cities, args.limit, args.use_cache) == (["sf", "nyc"], 5, False)
    assert not hasattr(args, "out_dir")
    assert (
        parse_args(
            "train_closure_model data --model-positive-weight 5".split()
        ).model_positive_weight
        == 5.0
    )


def test_cli_saves_result(spark, tables, out_dir):
    data_dir = tables(places=[place("in", lon=-20.5), place("out")])
    cli.main(
        [
            "places_in_box",
            data_dir,
            "--box",
            "-21",
            "-20",
            "10",
            "11",
            "--save-to",
            out_dir,
        ]
    )
    assert collect_as_dict(spark.read.parquet(out_dir), "id", "lon") == {"in": -20.5}
