"""Jobs that fetch responses from the provider API, import recorded responses and monitor the API quota."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.operators import responses
from shutterwatch.operators.counts import value_counts
from shutterwatch.operators.matching import (
    SEARCH_KEY_COLUMNS,
    captured_matches,
    extract_match_keys,
    with_search_key,
)
from shutterwatch.operators.ranking import rank_all
from shutterwatch.operators.responses import REQUEST_KEY_COLUMNS
from shutterwatch.plans.inputs import (
    RESPONSE_LOG,
    load_captured_responses,
    load_selected_places,
    read_table_or_empty,
)
from shutterwatch.session import materialize
from shutterwatch.sources import provider
from shutterwatch.sources.answer_files import read_cached_responses
from shutterwatch.sources.provider import ID_FIELDS, ProviderConfig
from shutterwatch.sources.store import Store, StoredTable
from shutterwatch.sources.tables import read_table

REQUESTS_PER_CHECKPOINT = 10_000
NOT_SENT = "not_sent"

_REQUEST_PARAM_TYPES = {
    "poi_id": "string",
    "lat": "double",
    "lon": "double",
    "name": "string",
}
# Only live API responses have quota values, and only imported responses have a response id.
_PROVENANCE_TYPES = {
    "quota_limit": "string",
    "quota_remaining": "string",
    "response_id": "bigint",
}


def capture_provider_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    city: str | None = None,
    start: int = 0,
    limit: int | None = None,
    answer_files: str | None = None,
    service: ProviderConfig | None = None,
    id_fields: Sequence[str] = ID_FIELDS,
    requests_per_save: int = REQUESTS_PER_CHECKPOINT,
) -> DataFrame:
    """Fetch missing search results and place details from the provider, and log the responses.

    ``city``, ``start`` and ``limit`` select a slice of the work queue, to stay within a quota. Requests
    are deduplicated, and are not sent if their response is cached in the ``answer_files`` directory.
    Failed requests are retried on the next run; "not found" is final. If no service is configured,
    pending requests are logged as ``not_sent``. Returns the full log and reports the remaining quota.
    """
    service = service or ProviderConfig.from_settings(spark)
    if not service:
        logging.getLogger(__name__).warning(
            "Nothing is sent, because %s is not set", provider.URL_SETTING
        )
    store = Store(spark, out_dir)
    response_log = store.table(RESPONSE_LOG)
    keys = extract_match_keys(load_selected_places(spark, data_dir, city, start, limit))

    def save_responses(raw_responses: DataFrame) -> None:
        parsed = provider.parse_responses(raw_responses, id_fields)
        is_malformed = (F.col("outcome") == "answered") & ~F.col("is_readable")
        _append(
            response_log,
            parsed.withColumn(
                "outcome", F.when(is_malformed, "failed").otherwise(F.col("outcome"))
            ),
        )

    # Run searches first, because their best matches also need detail requests.
    for build_requests in (_search_requests, _entry_requests):
        requests = build_requests(keys, *load_captured_responses(store, data_dir))
        if answer_files:
            save_responses(
                _pending_requests(
                    read_cached_responses(requests, answer_files),
                    response_log,
                    NOT_SENT,
                    "failed",
                )[0]
            )
        if service:
            pending, request_numbers = _pending_requests(
                requests, response_log, NOT_SENT, "failed"
            )
            for batch_start in request_numbers[::requests_per_save] or [
                request_numbers.start
            ]:
                batch = pending.filter(
                    F.col("request_no").between(
                        batch_start, batch_start + requests_per_save - 1
                    )
                )
                save_responses(provider.fetch_responses(batch, service))
        else:
            pending, _ = _pending_requests(requests, response_log)
            save_responses(
                pending.withColumns(
                    {"outcome": F.lit(NOT_SENT), "body": F.lit(None).cast("string")}
                )
            )

    logged = response_log.read_all()
    quota = logged.agg(
        responses.latest_quota(F.col("outcome") == "answered", "request_no").alias(
            "quota"
        )
    )
    store.report(
        provider_outcomes=value_counts(logged, "kind", "outcome"),
        provider_quota=quota.select("quota.*"),
    )
    return logged.select(
        "request_no", *REQUEST_KEY_COLUMNS, "path", "outcome", *provider.QUOTA_HEADERS
    )


def import_provider_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    id_fields: Sequence[str] = ID_FIELDS,
) -> DataFrame:
    """Import recorded provider responses into the response log, and return the status of each request.

    The latest usable response per request is upserted for the labelling jobs that share ``out_dir``.
    Requests without a usable response leave the log unchanged, and the import is idempotent.
    Incomplete requests and malformed bodies are quarantined in the ``unusable_responses`` report.
    """
    store = Store(spark, out_dir)
    recorded = responses.with_request_kind(
        read_table(spark, data_dir, "provider_responses")
    )
    deduplicated = recorded.select(
        "response_id", *REQUEST_KEY_COLUMNS, "http_status", "failure", "body"
    ).distinct()
    parsed = materialize(provider.parse_responses(deduplicated, id_fields))
    best_responses = materialize(
        responses.select_best_responses(parsed.filter(F.isnotnull("kind")))
    )
    _upsert(
        store.table(RESPONSE_LOG), best_responses.filter(F.col("outcome") == "answered")
    )

    is_malformed = (F.col("http_status") == 200) & ~F.col("is_readable")
    rejection_reason = F.when(F.isnull("kind"), "incomplete question").when(
        is_malformed, "unreadable body"
    )
    store.report(
        unusable_responses=parsed.select(
            "response_id", rejection_reason.alias("problem"), "body"
        ).dropna(subset="problem"),
        question_outcomes=value_counts(best_responses, "kind", "outcome"),
    )

    details, searches = (
        read_table_or_empty(store, data_dir, name)
        for name in ("poi_details", "poi_searches")
    )
    captured = _as_requests(details.select("poi_id")).unionByName(
        _as_requests(searches.select("lat", "lon", "name"))
    )
    request_key = F.struct(*REQUEST_KEY_COLUMNS).alias("question")
    captured_keys = captured.select(
        request_key, F.lit(True).alias("was_captured")
    ).distinct()
    entry = F.col("entry")
    is_answered = F.col("outcome") == "answered"
    array_columns = {
        "entry_ids": F.coalesce("candidates.poi_id", F.array(entry["poi_id"])),
        "entry_names": F.coalesce("candidates.name", F.array(entry["name"])),
        "dates_closed": F.coalesce(
            "candidates.date_closed", F.array(entry["date_closed"])
        ),
    }
    return (
        best_responses.select("*", request_key)
        .join(captured_keys, "question", "left")
        .select(
            "response_id",
            "kind",
            "n_responses",
            "outcome",
            *[
                F.when(is_answered, column).otherwise(F.array()).alias(name)
                for name, column in array_columns.items()
            ],
            F.isnotnull("was_captured").alias("was_captured"),
        )
    )


def provider_quota_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report the remaining quota and the number of long rate-limit backoffs per labelling run and hour."""
    store = Store(spark, out_dir)
    required_columns = (
        "response_id",
        "run_id",
        "responded_at",
        "http_status",
        *provider.QUOTA_HEADERS,
    )
    recorded = read_table(spark, data_dir, "provider_responses").select(
        *required_columns
    )
    latest_quota = responses.latest_quota(
        F.col("http_status") == 200, "response_id"
    ).alias("quota")
    store.report(
        quota_per_run=recorded.groupBy("run_id")
        .agg(latest_quota)
        .select("run_id", "quota.*")
    )
    return store.table("provider_quota").write(
        responses.hourly_quota(
            recorded.distinct(), provider.SUSTAINED_THROTTLE_THRESHOLD
        )
    )


def _search_requests(
    keys: DataFrame, details: DataFrame, searches: DataFrame
) -> DataFrame:
    places_to_search = keys.filter("embedded_id IS NULL AND lat IS NOT NULL")
    required_keys, captured_keys = (
        with_search_key(df).select(*SEARCH_KEY_COLUMNS).distinct()
        for df in (places_to_search, searches)
    )
    return _as_requests(
        required_keys.join(captured_keys, list(SEARCH_KEY_COLUMNS), "left_anti").toDF(
            "lat", "lon", "name"
        )
    )


def _entry_requests(
    keys: DataFrame, details: DataFrame, searches: DataFrame
) -> DataFrame:
    required_ids = captured_matches(keys, searches).select(
        F.col("wanted_id").alias("poi_id")
    )
    return _as_requests(
        required_ids.dropna().distinct().join(details, "poi_id", "left_anti")
    )


def _as_requests(request_params: DataFrame) -> DataFrame:
    requests = responses.with_request_kind(
        _add_missing_columns(request_params, _REQUEST_PARAM_TYPES)
    )
    return requests.select(
        *REQUEST_KEY_COLUMNS, provider.build_request_path().alias("path")
    )


def _add_missing_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in df.columns
        }
    )


def _pending_requests(
    requests: DataFrame, response_log: StoredTable, *retryable_outcomes: str
) -> tuple[DataFrame, range]:
    """Select and number the requests that are not logged, or are logged only with ``retryable_outcomes``."""
    if response_log.exists():
        requests = requests.join(
            response_log.read_all().filter(~F.col("outcome").isin(*retryable_outcomes)),
            "path",
            "left_anti",
        )
    return _number_requests(requests, response_log, "path")


def _number_requests(
    requests: DataFrame, response_log: StoredTable, order_by: str
) -> tuple[DataFrame, range]:
    """Add a ``request_no`` that continues the log's sequence, and return the requests and the assigned range."""
    next_request_no = 1 + (
        response_log.read_all().count() if response_log.exists() else 0
    )
    numbered, n_requests = rank_all(
        materialize(requests), [order_by], "request_no", start=next_request_no
    )
    return numbered, range(next_request_no, next_request_no + n_requests)


def _upsert(response_log: StoredTable, responses_df: DataFrame) -> None:
    """Append the responses that are newer than any previously imported for the same request."""
    responses_df = responses_df.withColumn("path", provider.build_request_path())
    if response_log.exists():
        latest_imported = (
            response_log.read_all()
            .groupBy("path")
            .agg(F.max("response_id").alias("newest"))
        )
        responses_df = responses_df.join(latest_imported, "path", "left").filter(
            "newest IS NULL OR response_id > newest"
        )
    numbered, request_numbers = _number_requests(
        responses_df, response_log, "response_id"
    )
    if request_numbers:
        _append(response_log, numbered)


def _append(response_log: StoredTable, responses_df: DataFrame) -> None:
    columns = (
        "request_no",
        *REQUEST_KEY_COLUMNS,
        "path",
        "outcome",
        "body",
        "entry",
        "candidates",
        *_PROVENANCE_TYPES,
    )
    response_log.add_batch(
        _add_missing_columns(responses_df, _PROVENANCE_TYPES).select(*columns),
        response_log.next_number(),
    )
