"""DuckDB reference queries for the labelling jobs."""

from shutterwatch.plans.shared_sql import (
    CITY_PLACES,
    EMBEDDED_ID,
    ENTRY_LABEL,
    LABEL_COUNTS,
    ON_MAP,
    TRAINING_LABELS,
    domain,
    haversine,
    is_nan,
    located,
    lowered,
    processed_places,
    stripped,
    training_labels,
)
from shutterwatch.plans.training_data_sql import PLACE_FEATURES

_SEARCHED = f"""(
    SELECT p.id AS place_id, s.candidates
    FROM {processed_places("places")} p JOIN poi_searches s
        ON p.name = s.name AND round(p.lat, 5) = round(s.lat, 5) AND round(p.lon, 5) = round(s.lon, 5)
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY search_id DESC) = 1)"""

_CAPTURED_CANDIDATES = f"""
    SELECT place_id, position::INT AS position,
        coalesce(nullif(c.poi_id, ''), nullif(c.legacy_id, ''), nullif(c.id, '')) AS candidate_id,
        if(c.distance IS NULL OR {is_nan("c.distance")}, 9999, c.distance) AS distance, c.name, c.tel, c.website
    FROM (SELECT place_id, unnest(candidates) AS c, generate_subscripts(candidates, 1) AS position FROM {_SEARCHED})
    WHERE c IS NOT NULL"""

NEAREST_ENTRIES = f"""
    WITH pairs AS (
        SELECT p.id AS place_id, poi_id, {haversine("p", "e")} AS distance
        FROM (FROM {located("places")} WHERE {ON_MAP}) p JOIN (FROM poi_details WHERE {ON_MAP}) e
            ON e.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
        WHERE round(distance, 6) <= 1000)
    SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY round(distance, 6), poi_id)::INT AS position,
        poi_id, distance
    FROM pairs QUALIFY position <= 5"""

_NEAREST_CANDIDATES = f"""
    SELECT place_id, position, poi_id AS candidate_id, distance, name, tel, website
    FROM ({NEAREST_ENTRIES}) JOIN poi_details USING (poi_id)"""


def _score_candidates(candidates_sql: str) -> str:
    """Build a query that scores candidates by distance, name similarity, phone and web domain.

    The recursive CTE finds the longest common substring by binary search on its length, then recurses
    on the left and right remainders. Frequent characters in long names are masked during the search,
    and the match is then extended over them.
    """
    place_name, candidate_name = (
        stripped(lowered(f"nullif({alias}.name, '')")) for alias in "pc"
    )
    return rf"""
        WITH RECURSIVE compared AS MATERIALIZED (
            SELECT c.*, {place_name} AS a, {candidate_name} AS b,
                coalesce(nullif(regexp_replace(p.phone, '\P{{Nd}}', '', 'g'), '')
                    = regexp_replace(c.tel, '\P{{Nd}}', '', 'g'), false) AS phone_match,
                coalesce(nullif({domain("p.website")}, '') = {domain("c.website")}, false) AS domain_match
            FROM ({candidates_sql}) c JOIN {processed_places("places")} p ON p.id = c.place_id),
        blocks(a, b, frequent, ours, theirs, low, high, shared) AS (
            SELECT a, b,
                coalesce(array_to_string([c FOR c IN list_distinct(string_split(b, ''))
                    IF length(b) >= 200 AND length(b) - length(replace(b, c, '')) > 1 + length(b) // 100], ''), ''),
                a, b, 0::BIGINT, least(length(a), length(b)), 0::BIGINT
            FROM (SELECT DISTINCT a, b FROM compared)
            UNION ALL
            SELECT a, b, frequent, unnest(CASE
                WHEN start IS NULL THEN [{{o: ours, t: theirs, l: low, h: size - 1, s: 0}}]
                WHEN size < high THEN [{{o: ours, t: theirs, l: size, h: high, s: 0}}]
                WHEN back + ahead > 0 THEN [
                    {{o: left(ours, start - back - 1), t: left(theirs, found - back - 1), l: 0, h: size, s: back}},
                    {{o: substr(ours, start + ahead), t: substr(theirs, found + ahead), l: 0, h: size, s: ahead}}]
                END, recursive := true)
            FROM (
                SELECT *, instr(masked, substr(ours, start, size)) AS found,
                    [n FOR n IN range(start) IF n + 1 IN (start, found)
                        OR ours[start - n - 1] <> theirs[found - n - 1]][1] AS back,
                    [n FOR n IN range(size, length(ours) + 1) IF ours[start + n] = ''
                        OR ours[start + n] <> theirs[found + n]][1] AS ahead
                FROM (
                    SELECT *, [i FOR i IN range(1, length(ours) - size + 2)
                        IF contains(masked, substr(ours, i, size))][1] AS start
                    FROM (
                        SELECT *, (low + high + 1) // 2 AS size,
                            translate(theirs, frequent, repeat(chr(1), length(frequent))) AS masked
                        FROM blocks WHERE ours <> '' AND theirs <> '')))),
        similarities AS (
            SELECT a, b, if(a || b = '', 1, 2 * sum(shared) / length(a || b)) AS ratio FROM blocks GROUP BY a, b)
        SELECT place_id, position, candidate_id, distance, coalesce(ratio, 0) AS name_similarity,
            phone_match, domain_match,
            0.4e0 * greatest(0, (100 - distance) / 100) + 0.4e0 * name_similarity
                + 0.1e0 * phone_match::INT + 0.1e0 * domain_match::INT AS score
        FROM compared LEFT JOIN similarities USING (a, b)"""


def _label_places(candidates_sql: str, condition: str = "true") -> str:
    return f"""
        WITH winners AS (
            FROM ({_score_candidates(candidates_sql)})
            QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY round(score, 9) DESC, position) = 1),
        matches AS (
            SELECT id, embedded, score, distance,
                CASE WHEN score IS NULL THEN 'search_not_found' WHEN distance > 100 THEN 'search_rejected_distance'
                    WHEN name_similarity < 0.5 THEN 'search_rejected_name_similarity'
                    ELSE 'search_match' END AS verdict,
                coalesce(embedded, if(verdict = 'search_match', candidate_id, NULL)) AS wanted
            FROM (SELECT id, {EMBEDDED_ID} AS embedded FROM places)
            LEFT JOIN winners ON if(embedded IS NULL, id, NULL) = place_id)
        SELECT id AS place_id, poi_id, name AS poi_name, date_closed, {ENTRY_LABEL} AS label,
            coalesce(list_contains(unresolved_flags, 'closed'), false) AS suspected_closed,
            CASE WHEN embedded IS NULL THEN verdict WHEN poi_id IS NULL THEN 'id_not_found' ELSE 'direct_match' END
                AS match_status,
            score AS match_score, distance AS search_distance
        FROM matches LEFT JOIN poi_details ON poi_id = wanted WHERE {condition}"""


CANDIDATE_SCORES = _score_candidates(_CAPTURED_CANDIDATES)

PLACE_LABELS = _label_places(_CAPTURED_CANDIDATES)

FULLY_CAPTURED_LABELS = _label_places(
    _CAPTURED_CANDIDATES,
    f"poi_id IS NOT NULL OR (wanted IS NULL AND id IN (SELECT place_id FROM {_SEARCHED}))",
)

OFFLINE_LABELS = _label_places(_NEAREST_CANDIDATES)

RESUMED_LABELS = f"""
    SELECT city, place_id, label, match_status, match_score, 'checkpoint' AS origin FROM place_labels
    QUALIFY row_number() OVER (PARTITION BY city, place_id ORDER BY label_id) = 1
    UNION ALL
    SELECT city, place_id, label, match_status, match_score, 'new'
    FROM {CITY_PLACES} JOIN ({PLACE_LABELS}) ON id = place_id ANTI JOIN place_labels USING (city, place_id)"""

_ONBOARDED_LABELS = f"""(
    SELECT label_id, place_id, city, label, match_status, match_score FROM place_labels
    UNION ALL
    SELECT 0, place_id, city, label, match_status, match_score
    FROM {CITY_PLACES} JOIN ({PLACE_LABELS}) ON id = place_id ANTI JOIN place_labels USING (city))"""

ONBOARDED_TRAINING_SET = f"""
    SELECT id, city, if(city IN (SELECT city FROM place_labels), 'stored', 'new') AS origin, y, weight,
        category_primary, source_datasets, days_since_update, url_alive, contact_richness
    FROM {training_labels(_ONBOARDED_LABELS)} JOIN ({PLACE_FEATURES}) USING (id)"""

SEARCH_CACHE_KEYS = r"""
    SELECT search_id, cache_key, count(DISTINCT question) OVER (PARTITION BY cache_key) AS requests_sharing
    FROM (
        SELECT DISTINCT search_id, printf('%.5f_%.5f_', lat, lon) || name AS question,
            left(regexp_replace(question, '[^\pL\pN_-]', '_', 'g'), 100) AS cache_key
        FROM poi_searches)"""

WORK_QUEUE = f"""
    SELECT city, id, route, row_number() OVER queue AS queue_position, ceil(queue_position / 50)::BIGINT AS batch_no,
        (sum(if(route = 'direct', 1, 2)) OVER queue)::BIGINT AS calls_so_far
    FROM (SELECT city, id, if({EMBEDDED_ID} IS NULL, 'search', 'direct') AS route FROM {CITY_PLACES})
    WINDOW queue AS (PARTITION BY city ORDER BY route, id)"""

WORKLOAD = f"""
    SELECT city, count(id) AS n_places, count(*) FILTER (done) AS n_done,
        count(*) FILTER (NOT done AND direct) AS pending_direct,
        count(*) FILTER (NOT done AND NOT direct) AS pending_search, pending_direct + 2 * pending_search AS calls_needed
    FROM city_boxes LEFT JOIN (
        SELECT city, id, {EMBEDDED_ID} IS NOT NULL AS direct,
            EXISTS (FROM place_labels l WHERE l.city = p.city AND l.place_id = p.id) AS done
        FROM {CITY_PLACES} p) USING (city)
    GROUP BY city"""

LABEL_DRIFT = f"""
    SELECT *, n_places / sum(n_places) OVER (PARTITION BY stored_status, stored_label) AS share
    FROM (
        SELECT t.match_status AS stored_status, t.label AS stored_label, coalesce(f.label, 'none') AS fresh_label,
            count(*) AS n_places
        FROM {TRAINING_LABELS} t JOIN ({PLACE_LABELS}) f ON id = place_id GROUP BY ALL)"""

LABEL_DISTRIBUTION = """
    SELECT city, field, value, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY city, field) AS share
    FROM (
        SELECT city, 'label' AS field, label AS value FROM place_labels
        UNION ALL SELECT city, 'match_status', match_status FROM place_labels WHERE match_status IS NOT NULL)
    GROUP BY city, field, value"""

CITY_LABEL_SUMMARY = f"""
    SELECT p.city, count(DISTINCT id) AS n_places, p.city IN (SELECT city FROM place_labels) AS has_labels,
        count(label_id) AS n_merged, {LABEL_COUNTS}, n_closed / nullif(n_merged, 0) AS closure_rate,
        count(*) FILTER (match_status = 'direct_match') / nullif(n_merged, 0) AS direct_share,
        count(*) FILTER (match_status = 'search_match') / nullif(n_merged, 0) AS search_share
    FROM {CITY_PLACES} p LEFT JOIN place_labels l ON l.city = p.city AND place_id = id GROUP BY p.city"""
