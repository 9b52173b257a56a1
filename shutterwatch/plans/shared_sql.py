"""DuckDB SQL fragments shared by the reference queries."""

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def first_item(items: str) -> str:
    """Return SQL for the first non-null item in a list."""
    return f"list_filter({items}, lambda item: item IS NOT NULL)[1]"


def is_nan(number: str) -> str:
    """Return a SQL NaN check. Avoids DuckDB's ``isnan``, which relies on Parquet statistics that exclude NaN."""
    return f"{number}::VARCHAR LIKE '%nan'"


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def lowered(text: str) -> str:
    """Return SQL that lowercases with full Unicode case mapping, preserving the dot on a dotted capital I (U+0130)."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def normalized(text: str) -> str:
    """Return SQL that lowercases a string, collapses and trims whitespace, and maps null to an empty string."""
    return f"trim(regexp_replace(coalesce({lowered(text)}, ''), '{WHITE_SPACE}+', ' ', 'g'), ' ')"


def domain(url: str) -> str:
    """Return SQL that extracts the host from a URL."""
    stripped_url = f"replace(replace(replace({lowered(url)}, 'https://', ''), 'http://', ''), 'www.', '')"
    return f"regexp_extract({stripped_url}, '^[^/?]*')"


def haversine(left: str, right: str) -> str:
    """Return SQL for the haversine distance in metres between the ``lat``/``lon`` coordinates of two relations."""
    return f"""2 * 6378137 * asin(sqrt(least(1, pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * pow(sin(radians({right}.lon - {left}.lon) / 2), 2))))"""


def overlaps(box: str) -> str:
    """Return SQL that checks whether a place's ``bbox`` intersects the bounding box in relation ``box``."""
    bounds = [
        f"{qualifier}.{bound}"
        for qualifier in ("bbox", box)
        for bound in ("xmin", "xmax", "ymin", "ymax")
    ]
    return f"""NOT ({" OR ".join(map(is_nan, bounds))})
        AND bbox.xmax::DOUBLE >= {box}.xmin AND bbox.xmin::DOUBLE <= {box}.xmax
        AND bbox.ymax::DOUBLE >= {box}.ymin AND bbox.ymin::DOUBLE <= {box}.ymax"""


def located(table: str) -> str:
    """Return a subquery that adds ``lon`` and ``lat`` to raw places by decoding their WKB point geometry."""
    x, y = (rf"""unhex(CASE WHEN octet_length(geometry) < 21 THEN NULL
            WHEN hex(geometry) LIKE '0000000001%' THEN substr(hex(geometry), {start}, 16)
            WHEN hex(geometry) LIKE '0101000000%' THEN
                regexp_replace(substr(hex(geometry), {start}, 16), '{"(..)" * 8}', '\8\7\6\5\4\3\2\1')
            END)::BIT::DOUBLE""" for start in (11, 27))
    return f"""(
        SELECT * EXCLUDE (x, y), if(isfinite(x) AND isfinite(y), x, NULL) AS lon,
            if(isfinite(x) AND isfinite(y), y, NULL) AS lat
        FROM (SELECT *, {x} AS x, {y} AS y FROM {table}))"""


def processed_places(table: str) -> str:
    """Return a subquery that flattens raw places into ``release`` and the 34 processed columns."""
    contact_columns = ", ".join(
        f"""coalesce({first_item(f"{kind}s")}, '') AS {kind}, coalesce(len({kind}s), 0)::INT AS {kind}_count,
            ({kind}_count > 0)::INT AS has_{kind}"""
        for kind in ("website", "phone", "email", "social")
    )
    address_columns = ", ".join(
        f"coalesce(addresses[1].{field}, '') AS address_{field}"
        for field in ("freeform", "country", "region", "locality", "postcode")
    )
    return rf"""(
        SELECT release, id, lat, lon, coalesce(names.primary, '') AS name, length(name)::INT AS name_len,
            coalesce(categories.primary, '') AS category_primary,
            coalesce(categories.alternate, []) AS category_alternates,
            len(category_alternates)::INT AS category_alt_count,
            if(confidence IS NULL OR {is_nan("confidence")}, 0, confidence) AS confidence,
            {contact_columns},
            coalesce(brand.names.primary, '') AS brand_name, (brand_name <> '')::INT AS has_brand,
            {address_columns}, (address_freeform <> '')::INT AS has_address,
            coalesce(list_sort(list_distinct([s.dataset FOR s IN sources IF s.dataset <> ''])), []) AS source_datasets,
            coalesce(len(sources), 0)::INT AS source_count,
            make_timestamp(list_max([
                if(regexp_matches(s.update_time, 'T.*[Z+-]'),
                    epoch_us(try_cast(s.update_time AS TIMESTAMPTZ)), epoch_us(try_cast(s.update_time AS TIMESTAMP)))
                FOR s IN sources IF regexp_matches(s.update_time, '^\d\d\d\d-\d\d-\d\d')])) AS last_update,
            coalesce(floor((epoch_us(TIMESTAMP '2026-02-01') - epoch_us(last_update)) / 864e8), -1)::INT
                AS days_since_update,
            coalesce(operating_status, 'unknown') AS operating_status
        FROM {located(table)})"""


def training_labels(labels_table: str) -> str:
    """Return a subquery that selects the first trusted label per place, with its target class and sample weight."""
    return f"""(
        SELECT place_id AS id, city, label, match_status, (label = 'closed')::INT AS y,
            CASE WHEN match_status = 'direct_match' THEN 1 WHEN match_score IS NULL OR {is_nan("match_score")} THEN 0.5
                ELSE 0.5 + 0.5 * least(1, greatest(0, match_score)) END::DOUBLE AS weight
        FROM {labels_table}
        WHERE label IN ('open', 'closed') AND match_status IN ('direct_match', 'search_match')
            AND place_id IN (SELECT id FROM places)
        QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY city, label_id) = 1)"""


EMBEDDED_ID = (
    "nullif(list_filter(sources, lambda s: s.dataset = 'PoiRef')[1].record_id, '')"
)

ENTRY_LABEL = """CASE WHEN date_closed <> '' THEN 'closed'
    WHEN list_contains(unresolved_flags, 'closed') THEN 'suspected_closed' WHEN poi_id IS NOT NULL THEN 'open' END"""

ON_MAP = "lat BETWEEN -85 AND 85 AND lon BETWEEN -180 AND 180"

CITY_PLACES = (
    f"(SELECT city, places.* FROM places JOIN city_boxes ON {overlaps('city_boxes')})"
)

TRAINING_LABELS = training_labels("place_labels")

LABEL_COUNTS = """count(*) FILTER (label = 'open') AS n_open, count(*) FILTER (label = 'closed') AS n_closed,
    count(*) FILTER (label = 'suspected_closed') AS n_suspected,
    count(label_id) - n_open - n_closed - n_suspected AS n_none"""
