"""Tests for URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shutterwatch.llm import queries
from shutterwatch.llm.url_filter import filter_urls
from shutterwatch.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import write_corpus
from tests.support import get_final_plan, collect_as_dict

RULE_SCHEMA = "host string, path string, verdict string"

# Maps each URL to the crawl rule expected to apply, or None if no rule matches.
CASES = {
    "https://WWW.Example.NET/en/page?x=1": "example.net/en/",
    "https://example.net/EN/": "net/",
    "https://notexample.net/en/": "net/",
    "https://example.net/en": "net/",
    "https://example.net": None,
    "https://example.net?/en/": None,
    "https://example.net:80/en/": None,
    "https://example.net./en/": None,
    "ftp://net/": "net/",
    "https://internet/": None,
    "https://a.b.example.com/de/\U0010ffff\U0010ffff#x": "example.com/de/",
    "https://É.org/fr/\nx": "org/fr/",
    "https://a.example/?next=http://example.com/de/": None,
    "example.net/en/": None,
    "://": None,
    "": None,
    None: None,
}


def collect_verdicts(result):
    return collect_as_dict(result, "page_id", "host", "path", "rule", "verdict")


def test_job_matches_brute_force_without_python_udfs(spark, small_dir):
    result = queries.url_verdicts(spark, small_dir)
    pages = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    expected = {
        page["page_id"]: brute_force.classify_url(page["url"], queries.URL_RULES)
        for page in pages
    }
    assert collect_verdicts(result) == expected
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_final_plan(result)
    )


def test_host_and_path_edge_cases(spark, tmp_path):
    actual = collect_verdicts(
        queries.url_verdicts(spark, write_corpus(tmp_path, urls=enumerate(CASES)))
    )
    assert [actual[n][2] for n in range(len(CASES))] == list(CASES.values())
    assert actual == {
        n: brute_force.classify_url(url, queries.URL_RULES)
        for n, url in enumerate(CASES)
    }


def test_deeply_nested_rules_and_skewed_host_across_many_partitions(
    spark, session_settings
):
    session_settings(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4)))

    def generate_path(max_length):
        return ("/" + "".join(rng.choices("x/y", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (generate_host(), generate_path(5), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"http://{generate_host() if n % 3 else 'b.a'}{generate_path(9)}"
        for n in range(3000)
    ] + ["http://a/" + "x" * 100_000]
    pages = create_local_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )
    result = filter_urls(pages, create_local_dataframe(spark, rules, RULE_SCHEMA))
    assert collect_verdicts(result) == {
        n: brute_force.classify_url(url, rules) for n, url in enumerate(urls)
    }


def test_handles_edge_case_rules_and_dirty_rows(spark):
    rows = [
        (1, "http://a.example/x"),
        (1, "http://a.example/x"),
        (None, "http://b.example"),
        (2, None),
    ]
    pages = create_local_dataframe(spark, rows, "page_id long, url string").withColumns(
        {"host": F.lit(1), "rule": F.lit(1)}
    )
    conflicting_rules = [("a.example", "/", "allow"), ("A.example", "/", "block")]
    incomplete_rules = [
        ("b.example", None, "allow"),
        (None, "/", "block"),
        ("", "", "allow"),
        ("a.example", "/x", None),
    ]
    rules = create_local_dataframe(
        spark, conflicting_rules + incomplete_rules, RULE_SCHEMA
    )
    assert sorted(
        map(tuple, filter_urls(pages, rules, default="block").collect()), key=str
    ) == [
        *[(1, "a.example", "/x", "a.example/", "block")] * 2,
        (2, "", "", None, "block"),
        (None, "b.example", "", "b.example", "allow"),
    ]
    assert [row.verdict for row in filter_urls(pages, rules.limit(0)).collect()] == [
        "allow"
    ] * 4
