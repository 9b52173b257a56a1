"""DuckDB SQL reference queries for the snapshot jobs."""

from shutterwatch.plans.shared_sql import normalized, stripped

_JSON_COLUMNS = (
    "sources",
    "names",
    "categories",
    "websites",
    "socials",
    "emails",
    "phones",
    "brand",
    "addresses",
)
CONTACTS = ("website", "social", "email", "phone")

# The 24 change features, comparing the base snapshot (alias b) with the current snapshot (alias c).
CHANGES = ", ".join(
    [
        "coalesce(c.confidence - b.confidence, 0) AS confidence_delta",
        *(
            f"c.{name} - b.{name} AS {name}_delta"
            for name in ("source_count", "name_len", "alternate_category_count")
        ),
        *(
            f"c.{name}_count - b.{name}_count AS {name}_count_delta"
            for name in CONTACTS
        ),
        "c.address_freeform_len - b.address_freeform_len AS address_freeform_len_delta",
        *(
            f"(b.has_{name} > c.has_{name})::INT AS lost_{name}"
            for name in (*CONTACTS, "brand", "street")
        ),
        *(
            f"(b.has_{name} < c.has_{name})::INT AS gained_{name}"
            for name in (*CONTACTS, "brand")
        ),
        *(
            f"(c.{name}_primary <> b.{name}_primary)::INT AS {name}_changed"
            for name in ("name", "category")
        ),
        *(
            f"(c.{name} <> b.{name})::INT AS {name}_changed"
            for name in ("country", "locality")
        ),
    ]
)


def _parse_snapshot(prefix: str) -> str:
    json_columns = ", ".join(
        f"try_cast({stripped(prefix + name)} AS JSON) AS {name}"
        for name in _JSON_COLUMNS
    )
    return f"(SELECT pair_id, try_cast({prefix}confidence AS DOUBLE) AS number, {json_columns} FROM snapshot_pairs)"


def _json_size(column: str) -> str:
    return f"""CASE json_type({column}) WHEN 'ARRAY' THEN json_array_length({column})::INT
        WHEN 'OBJECT' THEN len(json_keys({column})) WHEN 'VARCHAR' THEN length({column} ->> '$') ELSE 0 END::INT"""


def _features(prefix: str) -> str:
    name, category = (
        normalized(f"({column} ->> '$.primary')") for column in ("names", "categories")
    )
    country, region, locality, postcode, street = (
        normalized(f"(addresses ->> '$[0].{field}')")
        for field in ("country", "region", "locality", "postcode", "freeform")
    )
    contact_counts = ", ".join(
        f"{_json_size(f'{kind}s')} AS {kind}_count" for kind in CONTACTS
    )
    contact_flags = ", ".join(
        f"({kind}_count > 0)::INT AS has_{kind}" for kind in CONTACTS
    )
    return f"""(
        SELECT pair_id, if(isfinite(number), number, NULL) AS confidence, {_json_size("sources")} AS source_count,
            {name} AS name_primary, length(name_primary)::INT AS name_len, {category} AS category_primary,
            coalesce(json_array_length(categories, '$.alternate'), 0)::INT AS alternate_category_count,
            {contact_counts}, {contact_flags}, coalesce(len(json_keys(brand)) > 0, false)::INT AS has_brand,
            {country} AS country, {region} AS region, {locality} AS locality,
            left(regexp_replace({postcode}, '[^0-9a-z]', '', 'g'), 3) AS postcode_prefix,
            length({street})::INT AS address_freeform_len, (address_freeform_len > 0)::INT AS has_street
        FROM {_parse_snapshot(prefix)})"""


def _json_string(value: str) -> str:
    return (
        f"if(json_type({value}) = 'VARCHAR', json_extract_string({value}, '$'), NULL)"
    )


def _display_name(column: str, path: str) -> str:
    plain_name, english_name = (
        _json_string(f"json_extract({column}, '{path}{suffix}')")
        for suffix in ("", ".en")
    )
    fallback_name = _json_string(f"json_extract({column}, '{path}.*')[1]")
    return f"coalesce({plain_name}, nullif({english_name}, ''), {fallback_name}, '')"


def _contact(kind: str) -> str:
    first_contact = f"[item FOR item IN json_extract({kind}s, '$[*]') IF json_type(item) IN ('VARCHAR', 'OBJECT')][1]"
    nested_value = _json_string(f"json_extract({first_contact}, '$.value')")
    return f"coalesce({_json_string(first_contact)}, {nested_value}, '') AS {kind}"


def _imputed_features(prefix: str) -> str:
    return f"SELECT * REPLACE (coalesce(confidence, 0) AS confidence) FROM {_features(prefix)}"


CURRENT_FEATURES = _imputed_features("")

_PAIR_CHANGES = f"(SELECT pair_id, {CHANGES} FROM {_features('')} c JOIN {_features('base_')} b USING (pair_id))"

FEATURE_TABLE = rf"""
    FROM (SELECT pair_id, id, base_id, label FROM snapshot_pairs)
    JOIN ({CURRENT_FEATURES}) USING (pair_id)
    JOIN (SELECT pair_id, COLUMNS(* EXCLUDE (pair_id)) AS "\0_base" FROM ({_imputed_features("base_")})) USING (pair_id)
    JOIN {_PAIR_CHANGES} USING (pair_id)"""

CELL_SHAPE_PROFILE = f"""
    WITH cells AS (
        SELECT pair_id, column_name, {stripped("cell")} AS text FROM snapshot_pairs
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(f"{name}, base_{name}" for name in _JSON_COLUMNS)})))
    SELECT column_name,
        CASE WHEN text IS NULL THEN 'missing' WHEN text = '' THEN 'blank' WHEN NOT json_valid(text) THEN 'invalid'
            WHEN json_type(text) IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(json_type(text))
            WHEN json_type(text) = 'VARCHAR' THEN 'string' ELSE 'number' END AS shape,
        count(*) AS n_cells, min(pair_id) AS first_pair_id
    FROM cells GROUP BY ALL"""

DISPLAY_FIELDS = f"""
    SELECT pair_id, {_display_name("names", "$.primary")} AS name,
        {_display_name("brand", "$.names.primary")} AS brand_name,
        {", ".join(_contact(kind) for kind in ("website", "phone", "email", "social"))}
    FROM {_parse_snapshot("")}"""

CLASS_WEIGHTS = """
    SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS share,
        if(label IN (0, 1), sum(n_rows) OVER classes / (count(*) OVER classes * n_rows), NULL) AS class_weight
    FROM (SELECT label, count(*) AS n_rows FROM snapshot_pairs GROUP BY label)
    WINDOW classes AS (PARTITION BY label IN (0, 1))"""

ONE_HOT_INDICES = f"""
    WITH cells AS (
        SELECT pair_id, label, unnest([1, 2, 3]) AS field, unnest([country, region, category_primary]) AS value
        FROM {_features("")} JOIN snapshot_pairs USING (pair_id)),
    vocabulary AS (
        SELECT field, value, (row_number() OVER (ORDER BY field, value) - 1)::INT AS position
        FROM cells WHERE label IN (0, 1) GROUP BY field, value)
    SELECT pair_id, (SELECT count(*)::INT FROM vocabulary) AS width,
        coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS active
    FROM cells LEFT JOIN vocabulary USING (field, value) GROUP BY pair_id"""

NGRAM_WEIGHTS = f"""
    WITH words AS (
        SELECT pair_id, field, ' ' || unnest(string_split(text, ' ')) || ' ' AS word
        FROM (
            SELECT pair_id, unnest(['name', 'category']) AS field, unnest([name_primary, category_primary]) AS text
            FROM {_features("")})),
    counts AS (
        SELECT pair_id, field, gram, count(*)::INT AS tf, count(*) OVER (PARTITION BY field, gram) AS df
        FROM (
            SELECT pair_id, field, unnest([substr(word, i, n) FOR i IN range(1, length(word) - n + 2)]) AS gram
            FROM words, range(3, 6) sizes(n))
        GROUP BY pair_id, field, gram)
    SELECT pair_id, field, gram, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY pair_id, field)) AS weight
    FROM (
        SELECT *, tf * (ln((1 + (SELECT count(*) FROM snapshot_pairs)) / (1 + df)) + 1) AS raw
        FROM counts WHERE df >= 2)"""

SCALED_CHANGES = rf"""
    SELECT pair_id,
        COLUMNS(* EXCLUDE (pair_id)) / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (pair_id))) OVER (), 0), 1) AS "\0"
    FROM {_PAIR_CHANGES}"""
