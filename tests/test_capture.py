"""Test rate limiting, retries and the capture job. The service, API key and responses are fake."""

import json
import math
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shutterwatch.plans import capture, labeling
from shutterwatch.plans.inputs import RESPONSE_LOG
from shutterwatch.sources.provider import URL_SETTING, ProviderClient, ProviderConfig
from shutterwatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    city,
    get_file_mtimes,
    collect_as_dict,
    place,
    provider_source,
    records,
    utc,
)


class FakeProviderService:
    """Fake transport that returns canned responses in order, with a clock that only advances on sleep()."""

    def __init__(self, *responses):
        self.answers = list(responses)
        self.now = 1000.0
        self.asked_at = []
        self.connection = ProviderClient(
            ProviderConfig("https://provider.example", "test-key", transport=self), self
        )

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds

    def __call__(self, method, url, headers, timeout):
        assert headers["Authorization"] == "Bearer test-key"
        self.asked_at.append(round(self.now - 1000, 6))
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


def test_config_reads_url_from_session_and_hides_api_key(spark, session_settings):
    assert ProviderConfig.from_settings(spark) is None
    session_settings({URL_SETTING: "https://provider.example/"})
    assert ProviderConfig.from_settings(spark).base_url == "https://provider.example"
    assert "test-key" not in repr(
        ProviderConfig("https://provider.example", "test-key")
    )


def build_expected_import_rows(data_dir):
    """Yield the expected import rows, using the standard library's JSON parser as a reference."""
    details, searches, responses = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("poi_details", "poi_searches", "provider_responses")
    )
    captured_keys = {row["poi_id"] for row in details} | {
        (row["lat"], row["lon"], row["name"]) for row in searches
    }
    responses_by_request = defaultdict(dict)
    for row in responses:
        search_key = row["lat"], row["lon"], row["name"]
        if row["poi_id"] is not None or not (
            None in search_key or math.isnan(row["lat"] + row["lon"])
        ):
            responses_by_request[
                search_key if row["poi_id"] is None else row["poi_id"]
            ][row["response_id"]] = row

    def parse_response_body(row):
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            return None
        return body if row["http_status"] == 200 and isinstance(body, dict) else None

    def get_string(entry, name):
        return entry[name] if isinstance(entry.get(name), str) else None

    for request_key, rows in responses_by_request.items():
        row = max(
            rows.values(),
            key=lambda row: (parse_response_body(row) is not None, row["response_id"]),
        )
        body, status, is_search = (
            parse_response_body(row),
            row["http_status"],
            row["poi_id"] is None,
        )
        results = (body or {}).get("results") if is_search else [body]
        entries = (
            [entry for entry in results if isinstance(entry, dict)]
            if isinstance(results, list)
            else []
        )
        is_retryable = (
            row["failure"] == "timeout"
            if status is None
            else status == 429 or status >= 500
        )
        failure = (
            "not_found" if status == 404 else "retry" if is_retryable else "failed"
        )
        yield {
            "response_id": row["response_id"],
            "kind": "search" if is_search else "details",
            "n_responses": len(rows),
            "outcome": failure if body is None else "answered",
            "entry_ids": [
                get_string(entry, "place_ref")
                or get_string(entry, "ref")
                or get_string(entry, "id")
                or None
                for entry in entries
            ],
            "entry_names": [get_string(entry, "name") for entry in entries],
            "dates_closed": [get_string(entry, "date_closed") for entry in entries],
            "was_captured": request_key in captured_keys,
        }


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_import_matches_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        records(capture.import_provider_responses(spark, data_dir)),
        list(build_expected_import_rows(data_dir)),
    )


def test_import_overrides_captured_responses_and_is_idempotent(spark, tables, out_dir):
    closed_body = json.dumps({"date_closed": "2025-01-01"})
    responses = [
        {"poi_id": "renewed", "http_status": 200, "body": closed_body},
        {"poi_id": "renewed", "http_status": 200, "body": "<html>"},
        {"poi_id": "kept", "http_status": 404, "body": closed_body},
        {"name": "no point", "http_status": 200, "body": "{}"},
    ]
    inputs = {
        "places": [
            place(key, sources=provider_source(key)) for key in ("renewed", "kept")
        ],
        "poi_details": [{"poi_id": "renewed"}, {"poi_id": "kept"}],
    }
    data_dir = tables(
        **inputs,
        provider_responses=[
            {"response_id": n} | row for n, row in enumerate(responses, 1)
        ],
    )
    capture.import_provider_responses(spark, data_dir, out_dir=out_dir)
    rejected = collect_as_dict(
        Store(spark, out_dir).read_report("unusable_responses"),
        "response_id",
        "problem",
    )
    assert rejected == {2: "unreadable body", 4: "incomplete question"}

    mtimes_before = get_file_mtimes(f"{out_dir}/{RESPONSE_LOG}")
    stale_dir = tables(
        provider_responses=[responses[0] | {"response_id": 0, "body": "{}"}]
    )
    for folder in (data_dir, stale_dir):
        capture.import_provider_responses(spark, folder, out_dir=out_dir)
    assert get_file_mtimes(f"{out_dir}/{RESPONSE_LOG}") == mtimes_before
    labels_df = labeling.label_places(spark, data_dir, out_dir=out_dir)
    assert collect_as_dict(labels_df, "place_id", "label") == {
        "renewed": "closed",
        "kept": "open",
    }


def test_rate_limit_streak_spans_hours_until_request_is_served(spark, tables, out_dir):
    statuses_by_hour = {
        10: [200, 429, 429, 404, 429, 429],
        11: [503, None, 429, 429, 429, 429],
    }
    events = [
        (utc(2026, 1, 20, hour, 59), status)
        for hour, statuses in statuses_by_hour.items()
        for status in statuses
    ]
    rows = [
        {
            "response_id": n,
            "run_id": 1,
            "responded_at": timestamp,
            "http_status": status,
            "quota_limit": "500",
        }
        for n, (timestamp, status) in enumerate(events)
    ]
    report_df = capture.provider_quota_report(
        spark, tables(provider_responses=rows * 2), out_dir=out_dir
    )
    assert collect_as_dict(
        report_df,
        "hour_start",
        "n_responses",
        "n_refused",
        "n_pauses",
        "quota_remaining",
        "quota_low",
    ) == {
        utc(2026, 1, 20, 10): (6, 4, 0, 0, True),
        utc(2026, 1, 20, 11): (6, 4, 2, None, None),
    }
    assert collect_as_dict(
        Store(spark, out_dir).read_report("quota_per_run"), "run_id", "quota_limit"
    ) == {1: 500}
