"""Streaming aggregations of website probes.

Late and duplicate probes can arrive after any delay and must still be counted exactly once, so these
queries set no watermark and keep every probe id in state. Each micro-batch writes only the rows it changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.operators.liveness import FIRST_ERROR_STATUS, deciding_probe, is_alive
from shutterwatch.sources.store import Store
from shutterwatch.streaming.arrivals import FileStream


def stream_url_liveness(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the latest liveness status per URL. A late probe is counted but never overrides a newer one."""
    store = Store(spark, out_dir)
    table = store.table("url_liveness")

    def aggregate_by_url(probes_df: DataFrame) -> DataFrame:
        n_dead = F.count_if(~is_alive(F.col("http_status"))).alias("n_dead")
        by_url = _deduplicate_probes(probes_df.drop("failure")).groupBy("url")
        return by_url.agg(
            deciding_probe().alias("latest"), F.count("*").alias("n_probes"), n_dead
        ).select(
            "url",
            is_alive(F.col("latest.http_status")).alias("alive"),
            "latest.http_status",
            "latest.probed_at",
            "n_probes",
            "n_dead",
        )

    upsert = partial(table.add_batch, keys=["url"])
    FileStream(store, "url_liveness", "url_probes", aggregate_by_url, upsert).run(
        data_dir, inbox
    )
    return table.read_upserted(["url"])


def stream_probe_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Monitor a running website check by computing probe counts and percent dead per UTC hour of event time."""
    store = Store(spark, out_dir)
    table = store.table("probe_hours")

    def aggregate_by_hour(probes_df: DataFrame) -> DataFrame:
        status = F.col("http_status")
        timestamped_df = probes_df.select("probe_id", "probed_at", status).filter(
            F.isnotnull("probed_at")
        )
        by_hour = _deduplicate_probes(timestamped_df).groupBy(
            F.window("probed_at", "1 hour")["start"].alias("hour_start")
        )
        return by_hour.agg(
            F.count("*").alias("n_probes"),
            F.count_if(is_alive(status)).alias("n_alive"),
            F.count_if(status >= FIRST_ERROR_STATUS).alias("n_http_error"),
            F.count_if(status.isNull()).alias("n_no_answer"),
            (100.0 * F.count_if(~is_alive(status)) / F.count("*")).alias(
                "percent_dead"
            ),
        )

    upsert = partial(table.add_batch, keys=["hour_start"])
    FileStream(store, "probe_hours", "url_probes", aggregate_by_hour, upsert).run(
        data_dir, inbox
    )
    return table.read_upserted(["hour_start"])


def _deduplicate_probes(probes_df: DataFrame) -> DataFrame:
    """Deduplicate by probe id. The shuffle sends all copies of a probe to one task, so drop most map-side to limit skew."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["probe_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return probes_df.mapInArrow(
        deduplicate_within_batches, probes_df.schema
    ).dropDuplicates(["probe_id"])
