"""Shared DataFrame helpers for corpus operators: document ID handling and materialization of intermediate tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shutterwatch.llm.words import CHUNK_BYTES
from shutterwatch.session import (
    default_settings,
    new_scratch_dir,
    create_local_dataframe,
)

MAX_BITMAP_BYTES = 16 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Upstream shuffle files are never reread once a table is materialized, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Some tables have multi-megabyte rows; by default Parquet buffers 100 rows before checking the page size.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so it survives executor loss, and read it back."""
    spark = df.sparkSession
    path = new_scratch_dir(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept.
    Uniqueness is checked first to avoid shuffling the full table when there are no duplicates.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.col("row").cast("string")
    )
    ranked = docs.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("rank") == 1).select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one text chunk, unless the session already configures a batch size.

    Each batch has several copies in memory, inside and outside the JVM. The setting is not restored, as evaluation is lazy.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        # Leave headroom, because a batch includes the row that pushes it over the limit.
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES * 7 // 8)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as long, ``text`` as string and any ``extra_cols``, and limit the Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def prefilter_by_doc_id(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to ``target_ids``, allowing false positives, so a later join need not shuffle every text.

    IDs are hashed into a bitmap of at most :data:`MAX_BITMAP_BYTES`; the false positive rate rises as it fills.
    """
    bitmap = np.zeros(min(target_ids.count() // 2 + 1, MAX_BITMAP_BYTES // 8), "<i8")
    bit_index = F.pmod(
        F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * len(bitmap))
    ).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    word_indices, word_masks = (
        target_ids.groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitmap[word_indices.to_numpy()] = word_masks.to_numpy()
    # Use a scalar subquery, since a literal would embed the whole bitmap in every query plan string.
    bitmap_subquery = create_local_dataframe(
        docs.sparkSession, [(bitmap.tobytes(),)], "bitmap binary"
    ).scalar()
    byte = F.conv(
        F.hex(F.substring(bitmap_subquery, F.shiftright(bit_index, 3) + 1, 1)), 16, 10
    ).cast("int")
    return docs.filter(F.getbit(byte, bit_index % 8) == 1)


def in_first_fold(n_folds: int) -> Column:
    """Return a deterministic holdout predicate: the CRC-32 of ``doc_id`` as a string is divisible by ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0
