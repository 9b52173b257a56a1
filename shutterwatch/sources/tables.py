"""Input table schemas and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_PLACES_SCHEMA = """
    id string, release string,
    names struct<primary: string>,
    categories struct<primary: string, alternate: array<string>>,
    confidence double,
    websites array<string>, socials array<string>, emails array<string>, phones array<string>,
    brand struct<names: struct<primary: string>>,
    addresses array<struct<freeform: string, locality: string, postcode: string, region: string, country: string>>,
    sources array<struct<dataset: string, record_id: string, update_time: string>>,
    operating_status string,
    bbox struct<xmin: float, xmax: float, ymin: float, ymax: float>,
    geometry binary
"""

CANDIDATES_SCHEMA = """array<struct<
    poi_id: string, legacy_id: string, id: string, name: string, tel: string, website: string, distance: double>>"""

SCHEMAS = {
    "places": RAW_PLACES_SCHEMA,
    "place_history": RAW_PLACES_SCHEMA,
    "city_boxes": "city string, xmin double, xmax double, ymin double, ymax double",
    "poi_details": """poi_id string, name string, tel string, website string, date_closed string,
        unresolved_flags array<string>, lat double, lon double""",
    "poi_searches": f"search_id bigint, lat double, lon double, name string, candidates {CANDIDATES_SCHEMA}",
    "place_labels": """label_id bigint, place_id string, city string, label string, match_status string,
        match_score double""",
    "url_status": "place_id string, alive boolean",
    "url_probes": "probe_id bigint, url string, probed_at timestamp, http_status int, failure string",
    "audit_sheets": "sheet_id bigint, body string",
    "radius_requests": "request_id bigint, lat double, lon double, radius_m double, max_rows int",
    "provider_responses": """response_id bigint, run_id bigint, responded_at timestamp, poi_id string, lat double,
        lon double, name string, http_status int, failure string, quota_limit string, quota_remaining string,
        quota_reset string, body string""",
}

# Older map releases lack this column, in which case it is read as null.
OPTIONAL_COLUMNS = {"operating_status"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Raises ``ValueError`` if a required column is missing, since Spark would silently fill it with nulls.
    """
    path = get_table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    missing_columns = (
        set(df.columns) - set(spark.read.parquet(path).columns) - OPTIONAL_COLUMNS
    )
    if missing_columns:
        raise ValueError(
            f"{path} lacks required columns: {', '.join(sorted(missing_columns))}"
        )
    return df


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the table's declared schema."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)
