"""Spark session configuration, shared scratch directories and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which the JSON projections would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Folds and micro-batches repeat the same plans; cache the generated classes to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression slows down wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("shutterwatch").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not _is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="shutterwatch-")
            )
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, since plain lists would start Python workers on read."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset in local mode."""
    if spark.conf.get(SHUFFLE_SETTING, None) is None and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_SETTING))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``size_bytes`` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df.hint("broadcast") if size_bytes <= threshold else df


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool so their Spark jobs overlap; return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
