"""Spark source for the provider API: maps a DataFrame of requests to a DataFrame of responses."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shutterwatch.functions.json_cells import (
    JSON_WHITESPACE,
    JsonColumn,
    get_variant_array,
    get_variant_map,
    parse_json_columns,
    get_variant_string,
)
from shutterwatch.functions.text import first_non_empty
from shutterwatch.operators.matching import CANDIDATES_PER_SEARCH
from shutterwatch.sources.web import NO_ANSWER, Response, Transport, send

URL_SETTING = "spark.shutterwatch.provider.url"
API_KEY_ENV_VAR = "SHUTTERWATCH_PROVIDER_KEY"

# Response fields that may contain an entry's ID, in order of preference.
ID_FIELDS = ("place_ref", "ref", "id")

# Maps each output column to the rate-limit header it records.
QUOTA_HEADERS = {
    "quota_limit": "x-ratelimit-limit",
    "quota_remaining": "x-ratelimit-remaining",
}

# Backoff after each failed attempt, with a longer delay after several consecutive HTTP 429 responses.
RETRY_DELAYS_S = (1, 2, 4)
SUSTAINED_THROTTLE_THRESHOLD = 3
SUSTAINED_THROTTLE_DELAY_S = 60


@dataclass(frozen=True)
class ProviderConfig:
    """Connection settings for the provider API. The rate limit is shared across all connections."""

    base_url: str
    api_key: str = field(default="", repr=False)
    requests_per_second: float = 50.0
    connections: int = 10
    timeout_s: float = 30.0
    extra_headers: Mapping[str, str] = field(default_factory=dict)
    transport: Transport = send

    @classmethod
    def from_settings(cls, spark: SparkSession) -> ProviderConfig | None:
        """Build a config from the session's provider URL and the environment's API key; return ``None`` if no URL is set."""
        base_url = spark.conf.get(URL_SETTING, None)
        return (
            cls(base_url.rstrip("/"), os.environ.get(API_KEY_ENV_VAR, ""))
            if base_url
            else None
        )


class ProviderClient:
    """Per-task API client that enforces its share of the rate limit and retries transient failures.

    ``quota`` holds the raw rate-limit header values from the latest response.
    """

    def __init__(self, config: ProviderConfig, clock=time):
        self._service = config
        self._clock = clock
        self._headers = {
            "Accept": "application/json",
            "Authorization": f"Bearer {config.api_key}",
        }
        self._headers.update(config.extra_headers)
        self._not_before = 0.0
        self._refusals = 0
        self.quota = dict.fromkeys(QUOTA_HEADERS)

    def ask(self, path: str) -> tuple[str, str | None]:
        """GET ``path`` with retries; return the outcome (``answered``, ``not_found`` or ``failed``) and, on success, the body."""
        for delay_s in RETRY_DELAYS_S:
            response = self._send(path)
            if response is None or response.status >= 500:
                self._hold(delay_s)
            elif response.status == 429:
                self._hold(
                    SUSTAINED_THROTTLE_DELAY_S
                    if self._refusals % SUSTAINED_THROTTLE_THRESHOLD == 0
                    else delay_s
                )
                reset_at = response.headers.get("x-ratelimit-reset", "")
                self._not_before = max(
                    self._not_before, int(reset_at) if reset_at.isdecimal() else 0
                )
            elif response.status == 200:
                return "answered", response.body.decode(errors="replace")
            else:
                return ("not_found" if response.status == 404 else "failed"), None
        return "failed", None

    def _send(self, path: str) -> Response | None:
        config = self._service
        self._clock.sleep(max(self._not_before - self._clock.time(), 0))
        self._hold(config.connections / config.requests_per_second)
        try:
            response = config.transport(
                "GET", config.base_url + path, self._headers, config.timeout_s
            )
        except NO_ANSWER:
            return None
        self._refusals = self._refusals + 1 if response.status == 429 else 0
        self.quota = {
            name: response.headers.get(header) for name, header in QUOTA_HEADERS.items()
        }
        return response

    def _hold(self, seconds: float) -> None:
        self._not_before = max(self._not_before, self._clock.time() + seconds)


def build_request_path() -> Column:
    """Build the request path: a details lookup if ``poi_id`` is set, otherwise a search by ``name`` and coordinates."""
    details_path = F.concat(
        F.lit("/places/"), F.replace(F.url_encode("poi_id"), F.lit("+"), F.lit("%20"))
    )
    search_template = (
        f"/places/search?ll=%.5f,%.5f&query=%s&limit={CANDIDATES_PER_SEARCH}"
    )
    return F.coalesce(
        details_path,
        F.format_string(search_template, "lat", "lon", F.url_encode("name")),
    )


def parse_responses(df: DataFrame, id_fields: Sequence[str] = ID_FIELDS) -> DataFrame:
    """Parse each ``body`` by ``kind``: ``details`` into ``entry`` and ``search`` into ``candidates``.

    Both use the ``poi_details`` fields plus ``distance``, with the first non-empty of ``id_fields``
    as ``poi_id``. Both are null, and ``is_readable`` is false, unless the body is exactly one JSON object.
    """
    if not id_fields:
        raise ValueError("Name at least one field that holds an entry's id")

    def parse_entry(json_object: Column) -> Column:
        return F.struct(
            first_non_empty(
                *[get_variant_string(json_object[name]) for name in id_fields]
            ).alias("poi_id"),
            *[
                get_variant_string(json_object[name]).alias(name)
                for name in ("name", "tel", "website", "date_closed")
            ],
            F.transform(
                get_variant_array(json_object["unresolved_flags"]),
                lambda flag: get_variant_string(flag),
            ).alias("unresolved_flags"),
            *[
                F.try_variant_get(json_object[name], "$", "double").alias(name)
                for name in ("lat", "lon", "distance")
            ],
        )

    response = F.col("answer")
    results = F.array_compact(
        F.transform(
            get_variant_array(response["results"]),
            lambda result: get_variant_map(result),
        )
    )
    entry = parse_entry(response)
    candidates = F.coalesce(F.transform(results, parse_entry), F.array())
    parsed_df = parse_json_columns(
        df.withColumn("cell", F.col("body")), ["cell"], JSON_WHITESPACE
    )
    return parsed_df.withColumn("answer", JsonColumn("cell").members()).select(
        *df.columns,
        response.isNotNull().alias("is_readable"),
        F.when(response.isNotNull() & (F.col("kind") == "details"), entry).alias(
            "entry"
        ),
        F.when(response.isNotNull() & (F.col("kind") == "search"), candidates).alias(
            "candidates"
        ),
    )


def fetch_responses(requests_df: DataFrame, config: ProviderConfig) -> DataFrame:
    """Request each row's ``path`` and add ``outcome``, ``body``, ``quota_limit`` and ``quota_remaining``.

    Running one task per connection enforces the overall rate limit. Every action on the
    result resends the requests, so write it to storage first.
    """
    response_columns = ["outcome", "body", *QUOTA_HEADERS]

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = ProviderClient(config)
        for batch in batches:
            responses = [
                (*client.ask(path), *client.quota.values())
                for path in batch["path"].to_pylist()
            ]
            for index, name in enumerate(response_columns):
                batch = batch.append_column(
                    name,
                    pa.array([response[index] for response in responses], pa.string()),
                )
            yield batch

    schema = StructType(
        [
            *requests_df.schema,
            *[StructField(name, StringType()) for name in response_columns],
        ]
    )
    return requests_df.repartition(config.connections).mapInArrow(fetch_batches, schema)
