"""Builders for small input tables, and helpers to compare results with DuckDB and plain Python references."""

import itertools
import math
import struct
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shutterwatch.operators.snapshots import BASE_JSON_COLUMNS, JSON_COLUMNS
from shutterwatch.sources import folders
from shutterwatch.sources.tables import SCHEMAS

SNAPSHOT_SCHEMA = (
    "pair_id bigint, id string, base_id string, label bigint, confidence double, "
    + ", ".join(
        f"{name} string"
        for name in ("base_confidence", *JSON_COLUMNS, *BASE_JSON_COLUMNS)
    )
)
ALL_SCHEMAS = {**SCHEMAS, "snapshot_pairs": SNAPSHOT_SCHEMA}


def write_rows(path, table, rows):
    """Write dicts as one Parquet file with the table's schema; missing keys become null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table]))
        ),
        path,
    )


def write_tables(folder, **rows_by_table):
    assert set(rows_by_table) <= set(ALL_SCHEMAS)
    for table in ALL_SCHEMAS:
        write_rows(f"{folder}/{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def encode_wkb_point(lon, lat, byte_order="<"):
    return struct.pack(f"{byte_order}BIdd", byte_order == "<", 1, lon, lat)


def place(place_id, lat=10.5, lon=20.5, name=None, release="2026-01", **fields):
    bbox = {"xmin": lon, "xmax": lon, "ymin": lat, "ymax": lat}
    location = {"geometry": encode_wkb_point(lon, lat), "bbox": bbox}
    return (
        {"id": place_id, "release": release, "names": {"primary": name}}
        | location
        | fields
    )


def city(name, xmin=20.0, xmax=21.0, ymin=10.0, ymax=11.0):
    return {"city": name, "xmin": xmin, "xmax": xmax, "ymin": ymin, "ymax": ymax}


def label_row(
    label_id,
    place_id,
    label="open",
    city="town",
    match_status="direct_match",
    match_score=None,
):
    outcome = {"label": label, "match_status": match_status, "match_score": match_score}
    return {"label_id": label_id, "place_id": place_id, "city": city, **outcome}


def provider_source(record_id):
    return [{"dataset": "PoiRef", "record_id": record_id}]


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_as_dict(df, key_col, *value_cols):
    """Collect a DataFrame as a dict mapping a unique key to one value, or to a tuple of values."""
    rows = records(df)
    result = {
        row[key_col]: (
            row[value_cols[0]]
            if len(value_cols) == 1
            else tuple(row[name] for name in value_cols)
        )
        for row in rows
    }
    assert len(result) == len(rows), f"{key_col} repeats"
    return result


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(records(df), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
    assert len(actual) == len(expected)


def get_file_mtimes(folder):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopped_while_writing(table, skip=0):
    """Inject a failure after a job writes a version of the table but before it marks that version complete."""
    write_json = folders.write_json
    write_counter = itertools.count()

    def failing_write_json(spark, path, content):
        if f"/{table}/" in path and next(write_counter) >= skip:
            raise InterruptedError("stopped by the test")
        write_json(spark, path, content)

    with mock.patch.object(folders, "write_json", failing_write_json), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def haversine_distances(lat, lon, lats, lons):
    """Return the haversine distances in metres from one point to an array of points."""
    delta_lat = np.radians(np.asarray(lats) - lat)
    delta_lon = np.radians(np.asarray(lons) - lon)
    haversine = (
        np.sin(delta_lat / 2) ** 2
        + np.cos(np.radians(lat))
        * np.cos(np.radians(lats))
        * np.sin(delta_lon / 2) ** 2
    )
    return 2 * 6378137 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


def smoothed_target_mean(group_labels, all_labels):
    """Return a group's mean label with empirical Bayes shrinkage towards the global mean."""
    if len(group_labels) == 0 or np.var(all_labels) == 0:
        return np.mean(all_labels)
    group_weight = len(group_labels) / (
        len(group_labels) + np.var(group_labels) / np.var(all_labels)
    )
    return group_weight * np.mean(group_labels) + (1 - group_weight) * np.mean(
        all_labels
    )


def roc_auc(y, score):
    is_closed = np.asarray(y) == 1
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    n_closed = is_closed.sum()
    n_open = (~is_closed).sum()
    return (ranks[is_closed].sum() - n_closed * (n_closed + 1) / 2) / (
        n_closed * n_open
    )


def compute_reference_metrics(y, score):
    """Compute precision, recall and F1 at threshold 0.5, and average precision, directly from their definitions."""
    y, score = np.asarray(y), np.asarray(score)
    tp = int(y[score >= 0.5].sum())
    n_predicted_closed = int((score >= 0.5).sum())
    n_closed = int(y.sum())
    return {
        "precision": tp / n_predicted_closed if n_predicted_closed else 0.0,
        "recall": tp / n_closed if n_closed else 0.0,
        "f1": (
            2 * tp / (n_predicted_closed + n_closed)
            if n_predicted_closed + n_closed
            else 0.0
        ),
        "average_precision": (
            float(np.mean([y[score >= s].mean() for s in score[y == 1]]))
            if n_closed
            else 0.0
        ),
    }


def _normalize_row(row):
    return {
        name: (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if getattr(value, "tzinfo", None)
            else value
        )
        for name, value in sorted(row.items())
    }


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)
