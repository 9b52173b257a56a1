"""Numeric helpers that handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
