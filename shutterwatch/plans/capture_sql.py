"""DuckDB reference query for the provider quota report."""

HOURLY_QUOTA = """
    WITH responses AS (
        SELECT DISTINCT response_id, run_id, http_status,
            date_trunc('hour', make_timestamp(epoch_us(responded_at))) AS hour_start,
            try_cast(regexp_extract(quota_limit, '^[0-9]{1,18}$') AS BIGINT) AS allowed,
            try_cast(regexp_extract(coalesce(nullif(quota_remaining, ''), '0'), '^[0-9]{1,18}$') AS BIGINT) AS remaining
        FROM provider_responses),
    streaks AS (
        SELECT *, http_status = 200 AND allowed > 0 AND remaining IS NOT NULL AS is_reading,
            count(*) FILTER (http_status IN (200, 404)) OVER (PARTITION BY run_id ORDER BY response_id) AS streak
        FROM responses),
    counted AS (
        SELECT *, row_number() OVER (PARTITION BY run_id, streak, http_status ORDER BY response_id) AS nth FROM streaks)
    SELECT run_id, hour_start, count(*) AS n_responses, count(*) FILTER (http_status = 429) AS n_refused,
        count(*) FILTER (http_status = 429 AND nth % 3 = 0) AS n_pauses,
        arg_max(allowed, response_id) FILTER (is_reading) AS quota_limit,
        arg_max(remaining, response_id) FILTER (is_reading) AS quota_remaining, quota_remaining < 100 AS quota_low
    FROM counted GROUP BY run_id, hour_start"""
