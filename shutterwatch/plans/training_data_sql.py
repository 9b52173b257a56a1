"""DuckDB reference queries for the assembly and encoding jobs."""

from shutterwatch.plans.shared_sql import TRAINING_LABELS, processed_places

PLACE_FEATURES = f"""
    SELECT id, name_len, category_primary, category_alt_count AS category_alternates, category_alt_count,
        website_count, has_website, phone_count, has_phone, email_count, has_email, social_count, has_social, has_brand,
        address_country, address_region, address_locality, address_postcode, has_address,
        source_datasets, source_count, days_since_update, alive::DOUBLE AS url_alive,
        has_website + has_phone + has_email + has_address AS contact_richness
    FROM {processed_places("places")} LEFT JOIN url_status ON id = place_id"""

TRAINING_SET = f"FROM (SELECT id, city, y, weight FROM {TRAINING_LABELS}) JOIN ({PLACE_FEATURES}) USING (id)"

SCORING_SET = f"""
    FROM (
        SELECT place_id AS id, min(city) AS city FROM place_labels
        WHERE coalesce(label, '') NOT IN ('open', 'closed') GROUP BY place_id)
    JOIN ({PLACE_FEATURES}) USING (id)"""

SOURCE_FLAGS = f"""
    WITH training AS ({TRAINING_SET})
    SELECT id, [list_contains(source_datasets, dataset)::INT FOR dataset IN vocabulary] AS flags,
        ['src_' || dataset FOR dataset IN source_datasets] AS features
    FROM training, (SELECT list_sort(list_distinct(flatten(list(source_datasets)))) AS vocabulary FROM training)"""

CATEGORY_RATES = f"""
    SELECT category_primary, n AS n_rows, n_closed,
        if(n = 0 OR s * n + v = 0, g, (s * n * m + v * g) / (s * n + v)) AS encoded
    FROM (
        SELECT coalesce(categories.primary, '') AS category_primary, count(y) AS n,
            count(*) FILTER (y = 1) AS n_closed, avg(y) AS m, var_pop(y) AS v
        FROM places LEFT JOIN {TRAINING_LABELS} USING (id) GROUP BY ALL),
        (SELECT avg(y) AS g, var_pop(y) AS s FROM {TRAINING_LABELS})"""

SIGNAL_PROFILE = f"""
    WITH signals AS (
        SELECT y, has_website, has_phone, has_email, has_social, has_brand, has_address, contact_richness,
            coalesce(url_alive, -1)::INT AS url_alive,
            if(days_since_update < 0, -1, days_since_update // 365) AS stale_years
        FROM ({TRAINING_SET}))
    SELECT signal, value, count(*) AS n_rows, sum(y)::BIGINT AS n_closed, avg(y) AS closure_rate
    FROM (UNPIVOT signals ON COLUMNS(* EXCLUDE (y)) INTO NAME signal VALUE value) GROUP BY ALL"""
