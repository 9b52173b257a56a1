"""Value counts, shares and label counts for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import to_indicator

_LABEL_COUNT_COLUMNS = {
    "n_open": "open",
    "n_closed": "closed",
    "n_suspected": "suspected_closed",
}


def value_counts(
    df: DataFrame, *columns: Column | str, name: str = "n_rows"
) -> DataFrame:
    """Count the rows for each combination of values, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def with_share(
    counts: DataFrame, group_cols: Sequence[str], value_col: str = "n_rows"
) -> DataFrame:
    """Add ``share``: each row's fraction of its group total, or of the grand total if ``group_cols`` is empty."""
    total = F.sum(value_col).alias("_total")
    if not group_cols:
        return counts.withColumn("share", F.col(value_col) / counts.agg(total).scalar())
    with_totals = counts.join(counts.groupBy(*group_cols).agg(total), list(group_cols))
    return with_totals.select(
        *counts.columns, (F.col(value_col) / F.col("_total")).alias("share")
    )


def label_flags(label: Column) -> dict[str, Column]:
    """Return summable 0/1 indicators for open, closed, suspected and all other labels, including null."""
    flags = {
        name: to_indicator(label == value)
        for name, value in _LABEL_COUNT_COLUMNS.items()
    }
    return {
        **flags,
        "n_none": 1 - to_indicator(label.isin(*_LABEL_COUNT_COLUMNS.values())),
    }
