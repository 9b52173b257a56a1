"""DuckDB SQL reference queries for the release jobs."""

from shutterwatch.plans.shared_sql import (
    EMBEDDED_ID,
    ENTRY_LABEL,
    normalized,
    processed_places,
)
from shutterwatch.plans.snapshots_sql import CHANGES

_IS_LATEST = "row_number() OVER (PARTITION BY id ORDER BY release DESC) = 1"
_IS_REMOVED = "id NOT IN (SELECT id FROM places)"


def _features(table: str) -> str:
    return f"""(
        SELECT id, release, if(isfinite(raw.confidence), raw.confidence, NULL) AS confidence, source_count,
            {normalized("name")} AS name_primary, length(name_primary)::INT AS name_len,
            {normalized("category_primary")} AS category_primary, category_alt_count AS alternate_category_count,
            website_count, social_count, email_count, phone_count, has_website, has_social, has_email, has_phone,
            (brand IS NOT NULL)::INT AS has_brand,
            {normalized("address_country")} AS country, {normalized("address_locality")} AS locality,
            length({normalized("address_freeform")})::INT AS address_freeform_len,
            (address_freeform_len > 0)::INT AS has_street
        FROM {table} raw JOIN {processed_places(table)} USING (id, release))"""


FIELD_DELTAS = f"""
    SELECT id, b.release AS base_release, {CHANGES}
    FROM {_features("places")} c JOIN {_features("place_history")} b USING (id)"""

CHURN_SUMMARY = f"""
    WITH kept AS (
        SELECT *, list_bool_or([v <> 0 FOR v IN list_value(*COLUMNS(* EXCLUDE (id, base_release)))]) AS changed
        FROM ({FIELD_DELTAS}))
    SELECT release AS base_release, count(kept.id) AS n_kept, count(*) - n_kept AS n_removed,
        (SELECT count(*) FROM places) - count(kept.id) AS n_added, count(*) FILTER (changed) AS n_changed,
        count(*) FILTER (name_changed = 1) AS n_renamed, count(*) FILTER (category_changed = 1) AS n_recategorized,
        count(*) FILTER (lost_website + lost_social + lost_email + lost_phone > 0) AS n_lost_contact,
        n_changed / nullif(n_kept, 0) AS changed_share
    FROM place_history h LEFT JOIN kept ON h.id = kept.id AND release = kept.base_release GROUP BY release"""

CHANGE_LOG = """
    WITH seen AS (SELECT id, release FROM places UNION SELECT id, release FROM place_history),
    steps AS (
        SELECT release, lag(release) OVER (ORDER BY release) AS previous_release FROM seen GROUP BY release
        QUALIFY previous_release IS NOT NULL),
    later AS (SELECT steps.*, id, true AS is_there FROM steps JOIN seen USING (release)),
    earlier AS (SELECT steps.*, id, true AS was_there FROM steps JOIN seen ON seen.release = previous_release)
    SELECT release, id, previous_release,
        CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed' ELSE 'kept' END AS change
    FROM later FULL JOIN earlier USING (release, previous_release, id)"""

REMOVAL_LABELS = f"""
    SELECT id, 'closed' AS label, min(release) OVER (PARTITION BY id) AS first_release, release AS last_release,
        name, category_primary, lat, lon
    FROM {processed_places("place_history")} WHERE {_IS_REMOVED} QUALIFY {_IS_LATEST}"""

REMOVAL_AGREEMENT = f"""
    SELECT *, n_places / sum(n_places) OVER (PARTITION BY removed) AS share FROM (
        SELECT removed, coalesce({ENTRY_LABEL}, 'unknown') AS provider_label, count(*) AS n_places
        FROM (SELECT {_IS_REMOVED} AS removed, {EMBEDDED_ID} AS embedded FROM place_history QUALIFY {_IS_LATEST})
        LEFT JOIN poi_details ON poi_id = embedded GROUP BY ALL)"""

CATEGORY_REMOVAL_RATES = f"""
    SELECT *, n_removed / n_places AS removal_rate,
        removal_rate / nullif(sum(n_removed) OVER whole / sum(n_places) OVER whole, 0) AS lift
    FROM (
        SELECT release, coalesce(categories.primary, '') AS category_primary, count(*) AS n_places,
            count(*) FILTER ({_IS_REMOVED}) AS n_removed
        FROM place_history GROUP BY ALL)
    WINDOW whole AS (PARTITION BY release)"""

MERGED_RELEASE = f"""
    WITH incoming AS (SELECT * EXCLUDE (release) FROM {processed_places("places")}),
    held AS (
        SELECT * EXCLUDE (release) FROM {processed_places("place_history")}
        WHERE release = (SELECT max(release) FROM place_history))
    SELECT id, action, name, category_primary, website, phone, source_count, last_update FROM (
        SELECT *, CASE WHEN id NOT IN (SELECT id FROM held) THEN 'inserted'
            WHEN id IN (SELECT id FROM (FROM incoming INTERSECT FROM held)) THEN 'unchanged'
            ELSE 'updated' END AS action
        FROM incoming
        UNION ALL SELECT *, 'retired' FROM held WHERE {_IS_REMOVED})"""

RECORD_AGES = f"""
    SELECT release, category_primary, list(days_since_update ORDER BY days_since_update) AS ages
    FROM {processed_places("place_history")} WHERE last_update IS NOT NULL GROUP BY ALL"""
