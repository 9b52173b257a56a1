"""DuckDB reference queries for the place jobs."""

from shutterwatch.plans.shared_sql import (
    CITY_PLACES,
    ON_MAP,
    haversine,
    located,
    overlaps,
    processed_places,
)

_SHORT_FIELDS = "names.primary AS name, categories.primary AS category"

_REQUESTS = f"""(
    SELECT request_id, lat, lon, coalesce(radius_m, 500) AS radius, coalesce(max_rows, 1000) AS row_limit
    FROM radius_requests WHERE {ON_MAP} AND isfinite(radius) AND radius >= 0)"""

_SQUARES = f"""(
    SELECT request_id, row_limit, radius / 6378137 * 180 / pi() AS north, north / cos(radians(lat)) AS east,
        lon - east AS xmin, lon + east AS xmax, lat - north AS ymin, lat + north AS ymax
    FROM {_REQUESTS})"""

_ALL_RELEASES = (
    "(FROM places UNION ALL FROM place_history ANTI JOIN places USING (id, release))"
)

NEWEST_CITY_PLACES = f"""
    WITH store AS {_ALL_RELEASES}
    SELECT city, id, release, {_SHORT_FIELDS}, confidence, lon, lat
    FROM {located("store")} JOIN city_boxes ON {overlaps("city_boxes")}
    WHERE release = (SELECT max(release) FROM store)"""

PROCESSED_PLACES = f"SELECT * EXCLUDE (release) FROM {processed_places('places')}"

CITY_OPERATING_STATUS = f"""
    SELECT city, p.operating_status, count(*) AS n_places, sum(has_website)::BIGINT AS with_website,
        sum(has_phone)::BIGINT AS with_phone, max(last_update) AS newest_update
    FROM {CITY_PLACES} JOIN {processed_places("places")} p USING (id) GROUP BY ALL"""

PLACES_IN_BOX = f"""
    SELECT id, {_SHORT_FIELDS}, categories.alternate AS alternates, confidence, lon, lat
    FROM {located("places")}
    JOIN (VALUES (-122.52e0, -122.35e0, 37.70e0, 37.82e0)) box(xmin, xmax, ymin, ymax) ON {overlaps("box")}"""

PLACES_NEAR_POINTS = f"""
    SELECT request_id, id, {_SHORT_FIELDS}, confidence, lon, lat
    FROM {located("places")} JOIN {_SQUARES} squares ON {overlaps("squares")}
    QUALIFY row_limit <= 0 OR row_number() OVER (PARTITION BY request_id ORDER BY id) <= row_limit"""

AREA_TURNOVER = f"""
    WITH found AS (
        SELECT request_id, release, list(id) AS ids
        FROM {_ALL_RELEASES} JOIN {_SQUARES} squares ON {overlaps("squares")} GROUP BY ALL),
    steps AS (
        SELECT request_id, release, coalesce(ids, []) AS present,
            lag(coalesce(ids, [])) OVER (PARTITION BY request_id ORDER BY release) AS previous
        FROM {_SQUARES} CROSS JOIN (SELECT DISTINCT release FROM {_ALL_RELEASES})
        LEFT JOIN found USING (request_id, release))
    SELECT request_id, release, len(present) AS n_places,
        if(previous IS NULL, NULL, len(present) - len(list_intersect(present, previous))) AS n_added,
        len(previous) - len(list_intersect(present, previous)) AS n_removed,
        n_removed / nullif(len(previous), 0) AS removal_rate
    FROM steps"""

PLACES_WITHIN_RADIUS = f"""
    WITH pairs AS (
        SELECT request_id, row_limit, id, {haversine("r", "p")} AS distance_m
        FROM {_REQUESTS} r JOIN {located("places")} p
            ON p.lat BETWEEN r.lat - (radius + 1) / 1e5 AND r.lat + (radius + 1) / 1e5
        WHERE round(distance_m, 6) <= radius)
    SELECT request_id, id, row_number() OVER (PARTITION BY request_id ORDER BY round(distance_m, 6), id)::INT
        AS nearness, distance_m
    FROM pairs QUALIFY row_limit <= 0 OR nearness <= row_limit"""
