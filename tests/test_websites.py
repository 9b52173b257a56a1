"""Tests for website probing and the URL status cache. No network access; all sites and responses are synthetic."""

import io
import json
import socket
import ssl
import time
from pathlib import Path

import pytest
from shutterwatch.sources.url_cache import read_cache_json, write_cache_json
from tests.support import collect_as_dict, place, utc


def probe_row(probe_id, url, http_status, day=None):
    return {
        "probe_id": probe_id,
        "url": url,
        "http_status": http_status,
        "probed_at": day and utc(2026, 1, day),
    }


@pytest.fixture
def sites():
    names = ["up", "down", "cached", "unprobed"]
    return {
        "places": [place(name, websites=[None, f"{name}.example"]) for name in names]
        + [place("blank", websites=[" "])],
        "url_status": [
            {"place_id": "cached", "alive": True},
            {"place_id": "gone", "alive": False},
        ],
        "url_probes": [
            probe_row(1, "https://up.example", 399, day=20),
            probe_row(2, "https://up.example", 500, day=19),
            probe_row(3, "https://up.example", 500),
            probe_row(4, "https://down.example", 200, day=20),
            probe_row(5, "https://down.example", None, day=20),
            probe_row(6, "https://cached.example", 400, day=20),
        ],
    }


def test_json_cache_writes_one_object_per_file(spark, out_dir):
    entries = {
        key: len(key) % 2 == 0
        for key in ["", " A", "a", 'q"\\\n\r', "🍜", *map(str, range(300))]
    }
    write_cache_json(
        spark.createDataFrame(list(entries.items()), "place_id string, alive boolean"),
        out_dir,
        10,
    )
    json_objects = [
        json.loads(path.read_text()) for path in Path(out_dir).glob("part-*")
    ]
    assert len(json_objects) > 20
    assert sorted(item for obj in json_objects for item in obj.items()) == sorted(
        entries.items()
    )
    assert (
        collect_as_dict(read_cache_json(spark, out_dir), "place_id", "alive") == entries
    )
    assert read_cache_json(spark, f"{out_dir}/missing").isEmpty()


def test_truncated_cache_file_raises(spark, tmp_path):
    (tmp_path / "cache.json").write_text('{"a": true, "b": fa')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_cache_json(spark, str(tmp_path)).collect()
