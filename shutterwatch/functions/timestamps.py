"""ISO-8601 parsing and elapsed-day calculation, both independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_FULL_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_ABBREVIATED_ISO_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
)
_OMITTED_TIME_FIELD = r"(?<=[T:])(?=[:.])"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 calendar date or datetime to a timestamp, or null if invalid. Defaults to UTC.

    Spark's cast alone is too lenient (it accepts ``2020`` and ``12:30``) and interprets naive timestamps
    in the session time zone, so abbreviated forms are first expanded to the full format.
    """
    with_zone = F.regexp_replace(
        text, _ABBREVIATED_ISO_PATTERN, "$1-$2-$3T$4:$5:$6.$7UTC$8"
    )
    expanded = F.regexp_replace(with_zone, _OMITTED_TIME_FIELD, "00")
    return (
        F.when(text.rlike(_FULL_ISO_PATTERN), text)
        .when(text.rlike(_ABBREVIATED_ISO_PATTERN), expanded)
        .try_cast("timestamp")
    )


def days_until(timestamp: Column | str, as_of: datetime | str) -> Column:
    """Count the 24-hour periods from ``timestamp`` to ``as_of``, rounded down. A naive ``as_of`` is treated as UTC."""
    end = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    end_micros = (end.replace(tzinfo=end.tzinfo or timezone.utc) - _EPOCH) // timedelta(
        microseconds=1
    )
    elapsed_micros = end_micros - F.unix_micros(timestamp)
    return (
        (elapsed_micros - F.pmod(elapsed_micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY
    ).cast("int")
