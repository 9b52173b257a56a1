"""Versioned storage for job outputs: tables, models and reports.

Every write goes to a new directory, ``<root>/<name>/version=<number>-<random>``, and is committed
by adding a marker file. A failed job therefore leaves the previous state readable, a job can read
the table it is about to replace, and nothing is ever overwritten or deleted.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shutterwatch.functions.text import null_to_empty
from shutterwatch.session import new_scratch_dir, run_concurrently
from shutterwatch.sources import folders

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_complete.json"
_MAX_LOGGED_ROWS = 20
_MERGE_BATCH_SIZE = 4


class Store:
    """The output directory of one or more jobs. ``root`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, partition_column: str | None = None, regroup: bool = True
    ) -> StoredTable:
        """Return a table in this store, optionally partitioned by a non-null string column.

        Writes are rebalanced on that column to avoid many small files. Disable ``regroup`` when the
        input is already partitioned by it.
        """
        return StoredTable(self.spark, self.path(name), partition_column, regroup)

    def report(self, **reports: DataFrame) -> None:
        """Write each report as a table under ``reports/`` and log its first rows."""

        def write_report(name: str) -> None:
            self.table(f"reports/{name}").add(reports[name])
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "%s\n%s",
                    name,
                    self.read_report(name)
                    .limit(_MAX_LOGGED_ROWS)
                    .toPandas()
                    .to_string(index=False),
                )

        run_concurrently(self.spark, write_report, reports)

    def read_report(self, name: str) -> DataFrame:
        """Read the latest version of the named report."""
        return self.table(f"reports/{name}").read()


@dataclass(frozen=True)
class StoredTable:
    """A versioned table, read as its latest version, the union of all versions, or the latest version per partition."""

    spark: SparkSession
    path: str
    folder_per: str | None = None
    regroup: bool = True

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map committed version numbers (below ``before``) to directories, oldest first, skipping those superseded by compaction."""
        return dict(sorted(self._newest_first(before)))

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version (numbered below ``before``) is committed."""
        return any(self._newest_first(before))

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        return next((number + 1 for number, _ in self._newest_first()), 0)

    def newest_folder(self, before: int | None = None) -> str:
        """Return the directory of the latest version (numbered below ``before``)."""
        return self._folders(before, count=1)[0]

    @contextmanager
    def new_version(
        self, number: int | None = None, metadata: Mapping[str, Any] | None = None
    ) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        if number is None:
            number = self.next_number()
        folder = f"{self.path}/version={number:09d}-{uuid.uuid4().hex[:8]}"
        yield folder
        folders.write_json(self.spark, f"{folder}/{_COMMIT_MARKER}", metadata or {})

    def add(
        self,
        df: DataFrame,
        number: int | None = None,
        parts: Sequence[str] = (),
        **metadata: Any,
    ) -> str:
        """Write ``df`` as a new version and return its directory.

        ``parts`` lists the partition values that this version replaces, including those with no rows.
        """
        if self.folder_per and self.regroup:
            df = df.hint("rebalance", self.folder_per)
        with self.new_version(
            number, {"schema": df.schema.jsonValue(), "parts": list(parts), **metadata}
        ) as folder:
            df.write.parquet(folder, partitionBy=self.folder_per)
        return folder

    def add_batch(
        self, df: DataFrame, number: int, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Write a micro-batch under its batch number, making replays idempotent, and return the stored rows.

        Every four batches are compacted into one version, then every four of those, and so on. With ``keys``,
        compaction keeps only the latest row per key and sorts by key. Reading a million batches therefore opens
        at most thirty versions, and a key-range query skips most of the data in each.
        """
        batch_df = self.write(df, number)
        batches_to_compact = 1
        while (number + 1) % (batches_to_compact * _MERGE_BATCH_SIZE) == 0:
            batches_to_compact *= _MERGE_BATCH_SIZE
        if batches_to_compact > 1:
            start_version = number + 1 - batches_to_compact
            recent_df = self._scan(
                [
                    folder
                    for version, folder in self.versions(number + 1).items()
                    if version >= start_version
                ]
            )
            if keys:
                compacted_df = _get_latest_rows(
                    recent_df.repartitionByRange(*keys), keys
                ).sortWithinPartitions(*keys)
            else:
                compacted_df = recent_df.drop("version").hint("rebalance")
            self.add(compacted_df, number, since=start_version, merged_by=list(keys))
        return batch_df

    def write(
        self, df: DataFrame, number: int | None = None, parts: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`add`, but return the written version as a DataFrame."""
        return self._scan([self.add(df, number, parts)]).drop("version")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (numbered below ``before``)."""
        return self._scan([self.newest_folder(before)]).drop("version")

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read the union of all versions (numbered below ``before``), for append-only tables."""
        return self._scan(self._folders(before)).drop("version")

    def read_upserted(self, keys: Sequence[str]) -> DataFrame:
        """Read the latest row per key, for tables whose versions contain only changed rows."""
        paths = self._folders()
        if len(paths) == 1 and self._notes(paths[0]).get("merged_by") == list(keys):
            return self._scan(paths).drop("version")
        return _get_latest_rows(self._scan(paths).repartition(*keys), keys)

    def read_or_write(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version, or call ``build`` and write its result if no version exists."""
        return self.read() if self.exists() else self.write(build())

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table."""
        if self.exists():
            df = df.join(self.read_all(), list(keys), "left_anti").select(*df.columns)
            if df.isEmpty():
                return
        self.add(df)

    def ensure_parts(
        self,
        partitions: Sequence[str],
        build: Callable[[Sequence[str]], DataFrame],
        refresh: bool = False,
        sources: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the requested partitions, first building any that are missing (or all of them with ``refresh``).

        ``sources`` maps each partition to its source; a partition whose source has changed is rebuilt.
        """
        sources, stored_sources = sources or {}, {}
        for metadata in map(self._notes, self.versions().values()):
            stored_sources |= {
                part: metadata.get("sources", {}).get(part)
                for part in metadata["parts"]
            }
        parts_to_build = [
            part
            for part in partitions
            if refresh
            or part not in stored_sources
            or stored_sources[part] != sources.get(part)
        ]
        if parts_to_build or not self.exists():
            self.add(
                build(parts_to_build),
                parts=parts_to_build,
                sources={part: sources.get(part) for part in parts_to_build},
            )
        return self.read_parts(partitions)

    def parts(self) -> dict[str, str]:
        """Map each partition ever written to the latest version directory that contains it."""
        return {
            part: folder
            for folder in self.versions().values()
            for part in self._notes(folder)["parts"]
        }

    def read_parts(self, partitions: Sequence[str]) -> DataFrame:
        """Read the latest version of each requested partition."""
        folder_by_part = self.parts()
        parts_by_folder = {self.newest_folder(): []}
        for part in partitions:
            parts_by_folder.setdefault(folder_by_part[part], []).append(part)
        scans = [
            self._scan([folder]).where(F.col(self.folder_per).isin(parts))
            for folder, parts in parts_by_folder.items()
        ]
        return reduce(DataFrame.unionByName, scans).drop("version")

    def _newest_first(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield active versions, newest first, listing the table directory once and reading only their commit markers."""
        attempts = {}
        for name in folders.list_directory(self.spark, self.path):
            if name.startswith("version="):
                attempts.setdefault(
                    int(name.removeprefix("version=").partition("-")[0]), []
                ).append(f"{self.path}/{name}")
        for number in sorted(attempts, reverse=True):
            if before is None or number < before:
                committed = [
                    folder
                    for folder in attempts[number]
                    if folders.exists(self.spark, f"{folder}/{_COMMIT_MARKER}")
                ]
                if committed:
                    # If several commits share a version number, use the one that compacts the most versions.
                    before, folder = min(
                        (self._notes(path).get("since", number), path)
                        for path in committed
                    )
                    yield number, folder

    def _folders(
        self, before: int | None = None, count: int | None = None
    ) -> list[str]:
        paths = [
            folder for _, folder in sorted(islice(self._newest_first(before), count))
        ]
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return paths

    def _notes(self, folder: str) -> dict[str, Any]:
        return folders.read_json(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._notes(paths[-1])["schema"]).add(
            "version", "string"
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )
        # Spark reads an empty-string partition value back as null.
        return (
            df.withColumn(self.folder_per, null_to_empty(self.folder_per))
            if self.folder_per
            else df
        )


def _get_latest_rows(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. This needs only one sort if ``changes_df`` is already partitioned by ``keys``.

    Each key has at most one row per version, so there is no skew and map-side aggregation costs more than it saves.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("version"))
    )
    return (
        changes_df.withColumn("_age", row_number)
        .where(F.col("_age") == 1)
        .drop("_age", "version")
    )
