"""Time arithmetic in UTC microseconds, independent of the session's time zone."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}
_DURATION_TERM = rf"\s*(\d+)\s+({'|'.join(_UNIT_MICROS)})s?\s*"

_DATE = r"\d{4}-\d\d-\d\d"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_INSTANT = rf"^{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET})\z"
_FULL_LOCAL = rf"^{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?\z"
_ANY_ISO = (
    rf"^({_DATE}\z|{_DATE}[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)({_OFFSET})?\z"
)
_BASIC_DATE = r"^(\d{4})(\d\d)(\d\d)T"
_BASIC_TIME = r"(?<=^\d{8}T(?:\d\d|\d{4}))(?=\d\d)"


def micros(duration: str) -> int:
    """Convert a duration such as ``"30 seconds"`` or ``"1 hour 15 minutes"`` to microseconds."""
    text = duration.lower()
    if not re.fullmatch(f"(?:{_DURATION_TERM})+", text):
        raise ValueError(f"not a duration: {duration!r}")
    return sum(
        int(count) * _UNIT_MICROS[unit]
        for count, unit in re.findall(_DURATION_TERM, text)
    )


def floor_time(timestamp: Column | str, interval: str) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(interval))))


def add_micros(timestamp: Column | str, microseconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + microseconds)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return (pmod(unix_seconds(timestamp), lit(86_400)) / 3_600).cast("int")


def format_utc_hhmm(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HHmm``."""
    minute = (pmod(unix_seconds(timestamp), lit(3_600)) / 60).cast("int")
    return lpad((100 * utc_hour(timestamp) + minute).cast("string"), 4, "0")


def before_today(timestamp: Column | str) -> Column:
    """Check whether the UTC date is before today. Today is fixed when the expression is built."""
    return utc_date(timestamp) < datetime.now(UTC).date()


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC unless it has an offset; null if invalid.

    A plain cast is too lenient for device timestamps: it reads ``"173560"`` as a year and
    ``"01:02:03"`` as a time today. The format is therefore validated first, and only the rare short
    forms are normalized. A date without hyphens must include a time, since it could be any number.
    """
    extended_iso = regexp_replace(
        regexp_replace(text, _BASIC_TIME, ":"), _BASIC_DATE, "$1-$2-$3T"
    )
    local_time, offset = (
        regexp_extract(extended_iso, _ANY_ISO, group) for group in (1, 2)
    )
    local_time = translate(local_time, ",", ".").try_cast("timestamp_ntz")
    offset = coalesce(nullif(offset, lit("")), lit("Z"))
    return (
        when(text.rlike(_FULL_INSTANT), text)
        .when(text.rlike(_FULL_LOCAL), concat(text, lit("Z")))
        .otherwise(concat(local_time.cast("string"), offset))
        .try_cast("timestamp")
    )
