"""Reader for provider responses cached as JSON files: ``details/<key>.json`` and ``search/<key>.json``.

Single-machine tools cache responses in this layout. Reusing their cache avoids repeating the API requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.text import file_key
from shutterwatch.operators.joins import join_lookup

_KIND_AND_KEY_PATTERN = r"/(details|search)/([^/]*)\.json\z"


def build_search_key_text() -> Column:
    """Format a search's ``lat``, ``lon`` and ``name`` as the string its cache file key is derived from."""
    return F.format_string("%.5f_%.5f_%s", "lat", "lon", "name")


def read_cached_responses(requests_df: DataFrame, folder: str) -> DataFrame:
    """Return the requests that have a valid cache file, with ``outcome`` and ``body`` in the live response format.

    A details file contains the entry object; a search file contains a bare array of candidates.
    """
    files_df = requests_df.sparkSession.read.text(
        folder + "/{details,search}", wholetext=True, pathGlobFilter="*.json"
    )
    kind, key = (
        F.regexp_extract("_metadata.file_path", _KIND_AND_KEY_PATTERN, group)
        for group in (1, 2)
    )
    details_body = F.when(F.isnotnull(F.json_object_keys("value")), F.col("value"))
    search_body = F.when(
        F.isnotnull(F.json_array_length("value")),
        F.format_string('{"results": %s}', "value"),
    )
    responses_df = files_df.select(
        kind.alias("kind"),
        F.try_url_decode(key).alias("key"),
        F.when(kind == "search", search_body).otherwise(details_body).alias("body"),
    )
    key_text = F.when(F.col("kind") == "search", build_search_key_text()).otherwise(
        F.col("poi_id")
    )
    cache_hits_df = join_lookup(
        requests_df.withColumn("key", file_key(key_text)),
        responses_df.dropna(),
        ["kind", "key"],
        "inner",
    )
    return cache_hits_df.select(
        *requests_df.columns, F.lit("answered").alias("outcome"), "body"
    )
