"""Jobs that export audit sheets for manual review and import the reviewers' verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.text import SEARCH_BASE_URL, null_to_empty, build_search_url
from shutterwatch.models.closure import ClosureModel, ModelSpec, model_inputs
from shutterwatch.operators.flatten import DEFAULT_AS_OF
from shutterwatch.operators.metrics import SUSPICION_THRESHOLD
from shutterwatch.operators.ranking import rank_all
from shutterwatch.operators.splits import SEED, sample_per_stratum
from shutterwatch.plans.inputs import (
    load_flattened_places,
    load_labeled_places,
    load_training_rows,
)
from shutterwatch.session import materialize
from shutterwatch.sources import audit_sheets as sheets
from shutterwatch.sources.store import Store
from shutterwatch.sources.tables import read_table

SAMPLE_PER_LABEL = 50
AUDIT_THRESHOLD = 0.7


def import_audit_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sheet_files: str | None = None,
) -> DataFrame:
    """Import manually completed audit sheets into one typed table and quarantine malformed records.

    The sheets come from the ``audit_sheets`` table, or from the CSV files under ``sheet_files``.
    """
    store = Store(spark, out_dir)
    records = _read_sheet_records(spark, data_dir, sheet_files)
    store.table("rejected_audit_records").add(sheets.find_malformed_records(records))
    return store.table("audits").write(sheets.parse_audit_rows(records))


def audit_accuracy(
    spark: SparkSession, data_dir: str, *, sheet_files: str | None = None
) -> DataFrame:
    """Compute the audited accuracy of the provider's labels and of the model's suspected closures."""
    audits = sheets.parse_audit_rows(_read_sheet_records(spark, data_dir, sheet_files))
    correct_if_confident = F.when(
        F.col("p_closed") > SUSPICION_THRESHOLD, F.col("correct")
    )
    summary = audits.groupBy("sheet_title", null_to_empty("label").alias("label")).agg(
        F.count("correct").alias("n_audited"),
        F.sum("correct").alias("n_correct"),
        F.avg("correct").alias("accuracy"),
        F.count(correct_if_confident).alias("n_confident"),
        F.avg(correct_if_confident).alias("confident_accuracy"),
    )
    return summary.filter(F.col("n_audited") > 0)


def label_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    size: int = SAMPLE_PER_LABEL,
    seed: int = SEED,
    search_page: str = SEARCH_BASE_URL,
) -> DataFrame:
    """Randomly sample open and closed places (50 of each by default) into an audit sheet with search links."""
    store = Store(spark, out_dir)
    sampled_places = sample_per_stratum(
        load_labeled_places(store, data_dir), ["label"], size, seed=seed
    )
    sample = materialize(
        sampled_places.select(
            "label",
            "slot",
            "id",
            *_description_columns(),
            _search_url_column(search_page),
        )
    )
    columns = {name: F.col(name) for name in (*sheets.TEXT_HEADERS, "search_url")} | {
        sheets.LABEL_VERDICT: F.lit("")
    }
    position = F.col("slot") + F.when(F.col("label") == "open", size).otherwise(0)
    with store.table(sheets.LABEL_SHEET).new_version() as version_dir:
        sheets.write_sheets(sample, version_dir, sheets.LABEL_SHEET, columns, position)
    return sample


def suspicious_open_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    spec: ModelSpec = ModelSpec(),
    cut: float = AUDIT_THRESHOLD,
    search_page: str = SEARCH_BASE_URL,
) -> DataFrame:
    """Export places labelled open but predicted closed to audit sheets with search links."""
    store = Store(spark, out_dir)
    training = materialize(
        load_training_rows(store, data_dir, as_of).select(
            model_inputs(spec, also=["city"])
        )
    )
    scored = ClosureModel.fit(training, spec).score(training.filter(F.col("y") == 0))
    suspicious = materialize(
        scored.select("id", "city", "p_closed").filter(F.col("p_closed") > cut)
    )
    enriched = suspicious.join(load_flattened_places(store, data_dir), "id")
    # Materialize because ranking scans its input twice, the first time to sample it.
    sheet_rows = materialize(
        enriched.select(
            "id", *_description_columns(), "p_closed", _search_url_column(search_page)
        )
    )
    ranked, _ = rank_all(sheet_rows, [F.desc("p_closed"), "id"], "sheet_rank")

    columns = {name: F.col(name) for name in sheets.TEXT_HEADERS} | {
        "label": F.lit("open"),
        sheets.PROBABILITY_HEADER: F.format_string("%.3f", "p_closed"),
        "search_url": F.col("search_url"),
        sheets.SUSPICION_VERDICT: F.lit(""),
    }
    with store.table(sheets.SUSPICION_SHEET).new_version() as version_dir:
        sheets.write_sheets(
            ranked, version_dir, sheets.SUSPICION_SHEET, columns, F.col("sheet_rank")
        )
    return ranked.select("id", "sheet_rank", *sheet_rows.columns[1:])


def _read_sheet_records(
    spark: SparkSession, data_dir: str, sheet_files: str | None
) -> DataFrame:
    raw_sheets = (
        sheets.read_sheet_files(spark, sheet_files)
        if sheet_files
        else read_table(spark, data_dir, "audit_sheets")
    )
    return sheets.parse_sheet_records(raw_sheets)


def _description_columns() -> list[Column]:
    address = F.col("address_freeform").alias("address")
    category = F.col("category_primary").alias("category")
    return [F.col("name"), address, F.upper("city").alias("city"), category]


def _search_url_column(search_page: str) -> Column:
    return build_search_url("name", "address_freeform", search_page).alias("search_url")
