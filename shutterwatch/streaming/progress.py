"""Streaming job that tracks the progress of a labelling run from the label files it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.operators.counts import label_flags
from shutterwatch.sources.store import Store
from shutterwatch.streaming.arrivals import FileStream

_PLACE_KEY_COLUMNS = ["city", "place_id"]


def stream_label_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track per-city counts of processed places, labels and duplicate rows during a labelling run.

    Each place uses the row with its lowest label id, which may arrive last. Each micro-batch therefore
    retracts its places' previous contributions to the summary and adds their current ones.
    """
    store = Store(spark, out_dir)
    places_table = store.table("label_progress_places")
    summary_table = store.table("label_progress")

    def aggregate_by_place(labels_df: DataFrame) -> DataFrame:
        return labels_df.groupBy(*_PLACE_KEY_COLUMNS).agg(
            F.min_by("label", "label_id").alias("label"), F.count("*").alias("n_rows")
        )

    def update_progress(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = places_table.add_batch(batch_df, batch_id, _PLACE_KEY_COLUMNS)
        counts_df = _compute_count_deltas(changed_df, 1)
        if summary_table.exists(before=batch_id):
            history_by_place = _filter_to_changed_places(
                places_table.read_all(before=batch_id), changed_df
            ).groupBy(*_PLACE_KEY_COLUMNS)
            previous_places_df = history_by_place.agg(
                F.max_by("label", "n_rows").alias("label"),
                F.max("n_rows").alias("n_rows"),
            )
            previous_totals_df = summary_table.read(before=batch_id).drop(
                "closure_rate"
            )
            counts_df = counts_df.unionByName(
                _compute_count_deltas(previous_places_df, -1)
            ).unionByName(previous_totals_df)
        totals_df = counts_df.groupBy("city").agg(
            *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
        )
        summary_table.add_batch(
            totals_df.withColumn("closure_rate", F.expr("n_closed / n_places")),
            batch_id,
            ["city"],
        )

    FileStream(
        store, "label_progress", "place_labels", aggregate_by_place, update_progress
    ).run(data_dir, inbox)
    return summary_table.read()


def _filter_to_changed_places(
    history_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Semi-join history to the changed places. Runs label one city at a time, so key range filters let the scan skip other cities."""
    bounds = changed_df.agg(
        *[F.array(F.min(key), F.max(key)) for key in _PLACE_KEY_COLUMNS]
    ).first()
    for key, (lower_bound, upper_bound) in zip(_PLACE_KEY_COLUMNS, bounds):
        history_df = history_df.filter(F.col(key).between(lower_bound, upper_bound))
    return history_df.join(changed_df, _PLACE_KEY_COLUMNS, "left_semi")


def _compute_count_deltas(places_df: DataFrame, sign: int) -> DataFrame:
    counts = {
        "n_places": F.lit(1),
        **label_flags(F.col("label")),
        "n_repeats": F.col("n_rows") - 1,
    }
    return places_df.select(
        "city", *[(sign * count).alias(name) for name, count in counts.items()]
    )
