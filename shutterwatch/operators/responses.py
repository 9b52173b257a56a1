"""Derive request outcomes and quota usage from the provider's raw responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import to_indicator
from shutterwatch.functions.text import empty_to_null
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.ranking import with_running_totals

REQUEST_KEY_COLUMNS = ("kind", "poi_id", "lat", "lon", "name")
LOW_QUOTA_THRESHOLD = 100

_HOUR_MICROS = 3_600_000_000


def with_request_kind(responses: DataFrame) -> DataFrame:
    """Add the request ``kind`` (null for incomplete requests) and null out the search columns of details requests."""
    is_search = F.isnull("poi_id")
    has_coordinates = (
        F.isnotnull("lat") & F.isnotnull("lon") & ~F.isnan("lat") & ~F.isnan("lon")
    )
    kind = F.when(~is_search, "details").when(
        has_coordinates & F.isnotnull("name"), "search"
    )
    search_columns = {
        name: F.when(is_search, F.col(name)) for name in ("lat", "lon", "name")
    }
    return responses.withColumns({"kind": kind, **search_columns})


def select_best_responses(parsed_responses: DataFrame) -> DataFrame:
    """Deduplicate to one response per request, adding ``n_responses`` and the ``outcome``.

    Keeps the latest usable response, or the latest response if none is usable.
    """
    status = F.col("http_status")
    is_usable = status.eqNullSafe(200) & F.col("is_readable")
    is_retryable = (
        (status == 429)
        | (status >= 500)
        | (status.isNull() & (F.col("failure") == "timeout"))
    )
    outcome = (
        F.when(is_usable, "answered")
        .when(status == 404, "not_found")
        .when(is_retryable, "retry")
        .otherwise("failed")
    )
    response = F.struct(
        "response_id", outcome.alias("outcome"), "body", "entry", "candidates"
    )
    requests = parsed_responses.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.count("*").alias("n_responses"),
        F.max_by(response, F.struct(is_usable, "response_id")).alias("deciding"),
    )
    return requests.select(*REQUEST_KEY_COLUMNS, "n_responses", "deciding.*")


def latest_quota(is_success: Column, order_by: str) -> Column:
    """Build an aggregate that returns the quota from the latest successful response with valid headers.

    The result is a struct of ``quota_limit``, ``quota_remaining`` and ``quota_low``. A missing or
    empty ``quota_remaining`` header is treated as 0.
    """

    def parse_integer(header: Column) -> Column:
        return F.regexp_extract(header, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")

    limit = parse_integer(F.col("quota_limit"))
    remaining = parse_integer(F.coalesce(empty_to_null("quota_remaining"), F.lit("0")))
    is_low = (remaining < LOW_QUOTA_THRESHOLD).alias("quota_low")
    quota = F.struct(
        limit.alias("quota_limit"), remaining.alias("quota_remaining"), is_low
    )
    return F.max_by(
        quota, F.when(is_success & (limit > 0) & remaining.isNotNull(), F.col(order_by))
    )


def hourly_quota(responses: DataFrame, throttles_per_pause: int) -> DataFrame:
    """Report response, throttle and pause counts and the latest quota per run and UTC hour.

    Expects deduplicated responses. A run pauses after every ``throttles_per_pause`` throttled (HTTP 429)
    responses since its last 200 or 404. One run may account for most of the log, so throttles are
    counted with sliced running totals instead of a single window.
    """
    status = F.col("http_status")
    micros = F.unix_micros("responded_at")
    hour_start = F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS))).alias(
        "hour_start"
    )
    events = responses.select(
        "run_id", "response_id", hour_start, status, "quota_limit", "quota_remaining"
    )
    is_throttled = status == 429
    streak_keys = ["run_id", "n_served"]
    increments = {
        "n_served": to_indicator(status.isin(200, 404)),
        "n_refusals": to_indicator(is_throttled),
    }
    running_counts = with_running_totals(
        events, ["run_id"], ["response_id"], increments
    )
    streak_offsets = running_counts.groupBy(*streak_keys).agg(
        F.min(F.col("n_refusals") - to_indicator(is_throttled)).alias("n_earlier")
    )
    is_pause = is_throttled & (
        (F.col("n_refusals") - F.col("n_earlier")) % throttles_per_pause == 0
    )
    by_hour = join_lookup(running_counts, streak_offsets, streak_keys, "inner").groupBy(
        "run_id", "hour_start"
    )
    return by_hour.agg(
        F.count("*").alias("n_responses"),
        F.count_if(is_throttled).alias("n_refused"),
        F.count_if(is_pause).alias("n_pauses"),
        latest_quota(status == 200, "response_id").alias("quota"),
    ).select("run_id", "hour_start", "n_responses", "n_refused", "n_pauses", "quota.*")
