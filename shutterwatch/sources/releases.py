"""Read and publish map releases partitioned as ``release=<name>/theme=places/type=place``.

Externally published stores that use ``release/<name>`` instead can also be read.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.geo import with_z_order
from shutterwatch.sources import folders
from shutterwatch.sources.tables import RAW_PLACES_SCHEMA

_PLACES_FOLDER = "theme=places/type=place"


def list_releases(spark: SparkSession, root: str) -> list[str]:
    """Return the store's release names, oldest first, without listing the contents of any release."""
    return sorted(_find_release_folders(spark, root))


def get_latest_release(
    spark: SparkSession, root: str, default: str | None = None
) -> str | None:
    """Return the lexicographically greatest release name, or ``default`` if the store is empty."""
    return max(list_releases(spark, root), default=default)


def publish_releases(places_df: DataFrame, root: str) -> None:
    """Publish the releases in ``places_df`` that are not yet in the store. Each is published atomically and is immutable.

    Rows are sorted along a Z-order curve so that spatial queries can skip most row groups.
    """
    spark = places_df.sparkSession
    staging_dir = f"{root}/_draft-{uuid.uuid4().hex}"
    unpublished_df = places_df.filter(
        ~F.col("release").isin(list_releases(spark, root))
    )
    z_order_df = with_z_order(
        unpublished_df, F.col("bbox.ymin"), F.col("bbox.xmin"), "curve"
    )
    sorted_df = z_order_df.repartitionByRange("release", "curve").sortWithinPartitions(
        "release", "curve"
    )
    sorted_df.drop("curve").write.partitionBy("release").parquet(staging_dir)
    for folder in _find_release_folders(spark, staging_dir).values():
        folders.move(
            spark,
            f"{staging_dir}/{folder}",
            f"{staging_dir}/filed/{folder}/{_PLACES_FOLDER}",
        )
        folders.move(spark, f"{staging_dir}/filed/{folder}", f"{root}/{folder}")


def read_release(
    spark: SparkSession, root: str, release: str | None = None
) -> DataFrame:
    """Read the raw places of one release (the latest by default) without listing or reading other releases' files."""
    release_folders = _find_release_folders(spark, root)
    selected_release = (
        max(release_folders, default=None) if release is None else release
    )
    if selected_release not in release_folders:
        raise ValueError(
            f"No release {release or 'at all'} in {root}; it holds {sorted(release_folders)}"
        )
    folder = f"{root}/{release_folders[selected_release]}/{_PLACES_FOLDER}"
    return (
        spark.read.schema(RAW_PLACES_SCHEMA)
        .parquet(folder)
        .withColumn("release", F.lit(selected_release))
    )


def _find_release_folders(spark: SparkSession, root: str) -> dict[str, str]:
    release_folders = {
        name: f"release/{name}"
        for name in folders.list_directory(spark, f"{root}/release")
        if name[0] not in "._"
    }
    for name in folders.list_directory(spark, root):
        if name.startswith("release="):
            release_folders[
                unquote(name.removeprefix("release=")).replace(
                    "__HIVE_DEFAULT_PARTITION__", ""
                )
            ] = name
    return release_folders
