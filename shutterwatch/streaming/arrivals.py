"""Run a streaming query over all available files, resuming from its checkpoint on the next run."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shutterwatch.session import (
    SHUFFLE_SETTING,
    default_settings,
    new_scratch_dir,
    get_shuffle_partitions,
)
from shutterwatch.sources import folders
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import SCHEMAS, read_table, get_table_path

# Maximum input bytes per micro-batch. A file larger than this is processed in its own batch.
BATCH_BYTES_SETTING = "spark.shutterwatch.stream.batchBytes"
DEFAULT_BATCH_BYTES = 8 << 30

REPLAY_BATCHES = 3
_REPLAY_FILE_BYTES = 128 << 20

# The state has an entry for every place or probe ever seen, so use RocksDB to keep it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStream:
    """A streaming query over Parquet files with the schema of one input table.

    ``prepare`` applies the streaming transformations, including stateful ones. ``save`` receives each micro-batch
    and its batch id. A batch may be replayed after a failure, so writes must be keyed by that id to be idempotent.
    """

    store: Store
    name: str
    table: str
    prepare: Callable[[DataFrame], DataFrame]
    save: Callable[[DataFrame, int], object]

    def run(self, data_dir: str, inbox: str | None = None) -> None:
        """Resume from the checkpoint, process new files under ``inbox`` in size-limited micro-batches, and stop.

        If ``inbox`` is omitted, a copy of the input table is replayed in at least :data:`REPLAY_BATCHES` batches.
        To read a multi-file table in place instead, pass its folder as ``inbox``.
        """
        spark = self.store.spark
        batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
        if not inbox:
            inbox = self._deliver_table(data_dir, min(batch_bytes, _REPLAY_FILE_BYTES))
            batch_bytes = min(
                batch_bytes, folders.size_bytes(spark, inbox) // REPLAY_BATCHES
            )
        reader = spark.readStream.schema(SCHEMAS[self.table])
        stream_df = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        ).parquet(inbox)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.save)
        )
        checkpoint_dir = self.store.path(f"checkpoints/{self.name}")
        with default_settings(
            spark,
            {**STATE_SETTINGS, SHUFFLE_SETTING: str(get_shuffle_partitions(spark))},
        ):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint_dir
            )
        query.awaitTermination()

    def _deliver_table(self, data_dir: str, target_file_bytes: int) -> str:
        """Stage the input table in the store and return its path. The copy is published atomically and reused on restart.

        No shuffle is needed: each task splits its own partition into files.
        """
        spark = self.store.spark
        inbox = self.store.path(f"inbox/{self.name}")
        if not folders.exists(spark, inbox):
            source_df = read_table(spark, data_dir, self.table)
            temp_dir = f"{inbox}-draft-{uuid.uuid4().hex}"
            n_files = math.ceil(
                folders.size_bytes(spark, get_table_path(data_dir, self.table))
                / target_file_bytes
            )
            rows_per_file = math.ceil(source_df.count() / max(n_files, REPLAY_BATCHES))
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_dir)
            folders.move(spark, temp_dir, inbox)
        return inbox


def rebind_to_store_session(batch_df: DataFrame, store: Store) -> DataFrame:
    """Materialize a stateful query's micro-batch and read it back in the store's session.

    Stateful queries disable adaptive query execution (AQE), which joins need to handle skewed keys.
    """
    scratch_dir = new_scratch_dir(store.spark)
    batch_df.write.parquet(scratch_dir)
    return store.spark.read.schema(batch_df.schema).parquet(scratch_dir)
