"""DuckDB SQL for the expected contents of the streaming output tables after all input is processed."""

from shutterwatch.plans.shared_sql import LABEL_COUNTS

_PROBES = "(SELECT DISTINCT probe_id, url, make_timestamp(epoch_us(probed_at)) AS moment, http_status FROM url_probes)"

URL_LIVENESS = f"""
    SELECT url, coalesce(http_status < 400, false) AS alive, http_status, moment AS probed_at,
        count(*) OVER site AS n_probes, count(*) FILTER (NOT alive) OVER site AS n_dead
    FROM {_PROBES} WINDOW site AS (PARTITION BY url)
    QUALIFY row_number() OVER (site ORDER BY moment DESC NULLS LAST, probe_id DESC) = 1"""

PROBE_HOURS = f"""
    SELECT date_trunc('hour', moment) AS hour_start, count(*) AS n_probes,
        count(*) FILTER (http_status < 400) AS n_alive, count(*) FILTER (http_status >= 400) AS n_http_error,
        count(*) FILTER (http_status IS NULL) AS n_no_answer,
        100 * (n_http_error + n_no_answer) / n_probes AS percent_dead
    FROM {_PROBES} WHERE moment IS NOT NULL GROUP BY hour_start"""

LABEL_PROGRESS = f"""
    SELECT city, count(*) AS n_places, {LABEL_COUNTS}, sum(copies - 1)::BIGINT AS n_repeats,
        n_closed / n_places AS closure_rate
    FROM (
        SELECT *, count(*) OVER place AS copies FROM place_labels WINDOW place AS (PARTITION BY city, place_id)
        QUALIFY label_id = min(label_id) OVER place)
    GROUP BY city"""

RELEASE_CATALOG = """
    SELECT id, min(release) OVER place AS first_release, release AS last_release,
        (count(*) OVER place)::INT AS n_releases, names.primary AS name, categories.primary AS category,
        release < max(release) OVER () AS removed
    FROM place_history WINDOW place AS (PARTITION BY id) QUALIFY release = max(release) OVER place"""
