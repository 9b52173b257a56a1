"""DuckDB reference queries for the website jobs."""

from shutterwatch.plans.shared_sql import domain, first_item, stripped


def _websites_subquery(table: str) -> str:
    return f"""(
        FROM (SELECT id AS place_id, {first_item("websites")} AS website, addresses FROM {table})
        WHERE {stripped("website")} <> '')"""


_LIVENESS_RESULTS = f"""(
    SELECT place_id, coalesce(http_status < 400, false) AS fresh
    FROM {_websites_subquery("places")} JOIN url_probes ON url = if(website LIKE 'http%', website, 'https://' || website)
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY probed_at DESC NULLS LAST, probe_id DESC) = 1)"""

CACHE_ENTRIES = "SELECT place_id, alive FROM url_status"

CHECKED_WEBSITES = f"""
    SELECT place_id, alive, false AS is_new FROM url_status
    UNION ALL SELECT place_id, fresh, true FROM {_LIVENESS_RESULTS} ANTI JOIN url_status USING (place_id)"""

REFRESHED_CACHE = f"""
    SELECT place_id, coalesce(fresh, cache.alive) AS alive,
        CASE WHEN fresh IS NULL THEN 'untouched' WHEN cache.alive IS NULL THEN 'inserted'
            WHEN fresh <> cache.alive THEN 'flipped' ELSE 'confirmed' END AS change
    FROM url_status cache FULL JOIN {_LIVENESS_RESULTS} USING (place_id)"""

CACHE_SUMMARY = f"""
    SELECT (SELECT count(*) FROM {_websites_subquery("places")}) AS with_website,
        (SELECT count(*) FROM {_websites_subquery("places")} ANTI JOIN url_status USING (place_id)) AS n_due,
        count(*) AS n_cached, count(*) FILTER (alive) AS n_alive, n_cached - n_alive AS n_dead,
        100 * n_dead / nullif(n_cached, 0) AS percent_dead
    FROM url_status"""

DOMAIN_LIVENESS = f"""
    SELECT {domain("website")} AS domain, count(*) AS n_places, count(DISTINCT website) AS n_urls,
        count(alive) AS n_checked, count(*) FILTER (NOT alive) AS n_dead, n_dead / nullif(n_checked, 0) AS dead_share
    FROM {_websites_subquery("places")} LEFT JOIN url_status USING (place_id)
    WHERE {stripped("domain")} <> '' GROUP BY domain"""

EXACT_WEBSITE_COUNTS = f"""
    SELECT coalesce(addresses[1].country, '') AS country, count(*) AS n_rows, count(DISTINCT place_id) AS places,
        count(DISTINCT website) AS urls, count(DISTINCT nullif({domain("website")}, '')) AS domains
    FROM {_websites_subquery("(FROM places UNION ALL FROM place_history)")} GROUP BY country"""
