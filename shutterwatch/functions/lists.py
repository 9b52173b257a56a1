"""Null-safe helpers for array columns, where both the array and its elements may be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_count(items: Column | str) -> Column:
    """Return the array length including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def first_item(items: Column | str) -> Column:
    """Return the first non-null element, or null if there is none."""
    return F.coalesce(
        F.get(items, 0), F.get(F.array_except(items, F.array(F.lit(None))), 0)
    )
