"""Test column expressions against known values and the standard library."""

import difflib
import math
import random
import struct
import sys
from datetime import datetime, timezone
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from shutterwatch.functions import geo, text
from shutterwatch.functions.lists import first_item, item_count
from shutterwatch.functions.similarity import name_similarities, name_similarity
from shutterwatch.functions.timestamps import days_until, parse_iso_time
from shutterwatch.models.vectors import materialize_as_vectors, sparse_vector_struct
from tests.support import haversine_distances, collect_as_dict, utc, encode_wkb_point


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    results = collect_as_dict(
        df.select("n", function(F.col("value")).alias("result")), "n", "result"
    )
    return [results[n] for n in range(len(values))]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.normalize, {None: "", "　A \t b\n": "a b", "İ": "i̇", " ": ""}),
        (text.strip, {None: None, "  a  b\u0085\n": "a  b", "​a": "​a", "　": ""}),
        (
            text.postcode_prefix,
            {None: "", "94110-12": "941", " E1 6AN": "e16", "٩٤": ""},
        ),
        (
            text.phone_digits,
            {None: "", "+1 (555) 010-0": "15550100", "٥٥-５": "٥٥５", "²x": ""},
        ),
        (
            text.request_url,
            {
                "a.example": "https://a.example",
                "httpa": "httpa",
                "HTTP://a": "https://HTTP://a",
            },
        ),
        (text.file_key, {"1.5_-2.0_é́ 🍜²": "1_5_-2_0_é___²", "𠮷" * 101: "𠮷" * 100}),
        (
            text.web_domain,
            {
                None: "",
                "HTTPS://WWW.Shop.example/a?b": "shop.example",
                "shop.example:8080#top": "shop.example:8080#top",
                "awww.example?next=http://b/": "aexample",
                "hthttps://tp://a": "a",
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_column_function(spark, function, list(cases)) == list(cases.values())


def test_whitespace_constant_matches_unicode_regex(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    assert apply_column_function(
        spark, lambda value: F.regexp_replace(value, r"(?U)\S+", ""), [all_chars]
    ) == [text.WHITESPACE]


def test_search_url_encoding_round_trips(spark):
    (url,) = apply_column_function(
        spark,
        lambda name: text.build_search_url(name, F.lit("1 A+B St")),
        ["Café & 🍜 50%"],
    )
    assert " " not in url
    assert (
        unquote_plus(url.removeprefix(text.SEARCH_BASE_URL)) == "Café & 🍜 50% 1 A+B St"
    )


def test_list_helpers(spark):
    arrays = [None, [], [None], [None, "b", "a"], ["", "a"]]
    assert apply_column_function(spark, first_item, arrays, "array<string>") == [
        None,
        None,
        None,
        "b",
        "",
    ]
    assert apply_column_function(spark, item_count, arrays, "array<string>") == [
        0,
        0,
        1,
        3,
        2,
    ]


def test_wkb_point_decoding_is_bit_exact(spark):
    rng = random.Random(1)
    numbers = [
        0.0,
        -0.0,
        5e-324,
        2.3e-308,
        1.7e308,
        -122.4194,
        math.nan,
        math.inf,
        -math.inf,
    ]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    cases = [
        (x, rng.choice(numbers), byte_order) for x in numbers for byte_order in "<>"
    ]
    df = spark.createDataFrame(
        [(n, encode_wkb_point(*case)) for n, case in enumerate(cases)],
        "n int, geometry binary",
    )
    decoded = collect_as_dict(geo.with_point_coordinates(df), "n", "lon", "lat")
    for n, (x, y, _) in enumerate(cases):
        assert repr(decoded[n]) == repr(
            (x, y) if math.isfinite(x) and math.isfinite(y) else (None, None)
        )


def test_invalid_or_non_point_geometries_have_null_coordinates(spark):
    linestring = struct.pack("<BII4d", 1, 2, 2, 0, 0, 1, 1)
    df = spark.createDataFrame(
        [(None,), (b"",), (encode_wkb_point(1, 2)[:20],), (linestring,)],
        "geometry binary",
    )
    assert (
        geo.with_point_coordinates(df)
        .filter("lat IS NOT NULL OR lon IS NOT NULL")
        .isEmpty()
    )


def test_haversine_handles_antimeridian_and_antipode(spark):
    lons = [179.999, -179.999, -0.001]
    distances = apply_column_function(
        spark,
        lambda lon: geo.haversine_m(F.lit(0.0), F.lit(179.999), F.lit(0.0), lon),
        lons,
        "double",
    )
    assert distances == pytest.approx(
        [0, 222.639, math.pi * geo.EARTH_RADIUS_M], abs=1e-3
    )
    assert distances == pytest.approx(haversine_distances(0, 179.999, [0, 0, 0], lons))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_parse_iso_time_matches_python_in_any_session_time_zone(
    spark, session_settings, zone
):
    session_settings({"spark.sql.session.timeZone": zone})
    valid = [
        "2024-02-29",
        "20240229T101112",
        "2024-02-29T10",
        "2024-02-29 10:11",
        "2024-02-29T10:11Z",
        "2024-02-29T10:11:12",
        "2024-02-29T10:11:12,5-08",
        "2024-02-29T10:11:12.123456789Z",
        "2024-02-29T10:11:12+05:30",
        "2024-02-29T10:11:12+0530",
    ]
    invalid = [
        None,
        "",
        "unknown",
        "2024",
        "2024-2-9",
        "10:11",
        "2023-02-29",
        "0000-00-00",
        "2024-02-29T25:00:00Z",
    ]
    timestamps = [datetime.fromisoformat(value) for value in valid]
    expected = [
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        for timestamp in timestamps
    ]
    assert apply_column_function(spark, parse_iso_time, valid + invalid) == expected + [
        None
    ] * len(invalid)


def test_days_until_counts_24_hour_periods_not_calendar_days(spark):
    timestamps = [
        utc(2026, 1, 31, 23),
        utc(2026, 1, 31, 1),
        utc(2026, 1, 31, 1, 0, 0, 1),
        utc(2026, 2, 1, 2),
        None,
    ]
    ages = apply_column_function(
        spark,
        lambda timestamp: days_until(timestamp, "2026-02-01T01:00"),
        timestamps,
        "timestamp",
    )
    assert ages == [0, 1, 0, -1, None]


@pytest.mark.parametrize(
    ("name", "other", "expected"),
    [
        ("tide", "diet", 0.25),
        ("diet", "tide", 0.5),
        (" CAFE", "cafe　", 1),
        (" ", "\t", 1),
        ("", "", 0),
        ("a", None, 0),
    ],
)
def test_name_similarity_matches_known_values(name, other, expected):
    assert name_similarity(name, other) == expected


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.text("abcA é🍜", min_size=1, max_size=250),
    st.text("abcA é🍜", min_size=1, max_size=250),
)
def test_name_similarity_matches_difflib(name, other):
    matcher = difflib.SequenceMatcher(None, name.lower().strip(), other.lower().strip())
    assert name_similarity(name, other) == matcher.ratio()


def test_name_similarity_applies_autojunk_heuristic_to_long_names():
    assert name_similarity("x" + "ab" * 99, "y" + "ab" * 99) == 198 / 199
    assert name_similarity("x" + "ab" * 100, "y" + "ab" * 100) == 0
    assert name_similarity("x" + "ab" * 100 + "z", "y" + "ab" * 100 + "z") == 201 / 202


def test_name_similarities_preserve_array_positions(spark):
    arrays = [["diet", None, "tide"], [], None]
    similarities = apply_column_function(
        spark,
        lambda candidate_names: name_similarities(F.lit("tide"), candidate_names),
        arrays,
        "array<string>",
    )
    assert similarities == [[0.25, 0.0, 1.0], [], []]


@pytest.mark.parametrize("index_type", ["int", "bigint"])
def test_sparse_vector_preserves_double_precision(spark, index_type):
    indices = F.lit([1, 7]).cast(f"array<{index_type}>")
    df = spark.range(1).withColumn(
        "vector", sparse_vector_struct(9, indices, F.lit([0.1 + 0.2, -1e-300]))
    )
    vector = materialize_as_vectors(df, "vector").first().vector
    assert vector == SparseVector(9, {1: 0.1 + 0.2, 7: -1e-300})
