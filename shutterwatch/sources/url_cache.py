"""Read and write the URL cache in its interchange format: JSON files that map place ids to booleans."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.sources import folders
from shutterwatch.sources.tables import create_empty_table

ENTRIES_PER_FILE = 100_000


def write_cache_json(
    cache_df: DataFrame, folder: str, entries_per_file: int = ENTRIES_PER_FILE
) -> None:
    """Write the cache to a new folder, one JSON object per file.

    Each object must be built and parsed in full, so ids are hash-partitioned across enough files to keep each small.
    """
    n_files = max(
        math.ceil(cache_df.count() / entries_per_file),
        cache_df.sparkSession.sparkContext.defaultParallelism,
    )
    entries = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("place_id", "alive")))
    )
    json_df = cache_df.groupBy(F.pmod(F.xxhash64("place_id"), n_files)).agg(
        F.to_json(entries).alias("value")
    )
    json_df.select("value").write.option("maxRecordsPerFile", 1).text(folder)


def read_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON cache file or folder as ``place_id`` and ``alive``. Return an empty cache if the path is missing."""
    if not folders.exists(spark, path):
        return create_empty_table(spark, "url_status")
    entries = F.from_json("value", "map<string,boolean>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        F.explode(entries).alias("place_id", "alive")
    )
