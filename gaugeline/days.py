"""Time bounds for jobs: UTC date ranges and a table's latest timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Days:
    """Inclusive date range from ``first`` to ``last``. Jobs accept ``None`` for no date filter."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day, {self.first}, is after the last, {self.last}"
            )

    @classmethod
    def parse(cls, text: str) -> Days:
        """Read ``2025-03-09`` or ``2025-03-01..2025-03-09``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def since(cls, timestamp: datetime) -> Days:
        """Return an open-ended range starting on the UTC date of ``timestamp``."""
        return cls(timestamp.astimezone(UTC).date(), date.max)

    @property
    def start(self) -> datetime:
        return datetime.combine(self.first, time(), UTC)

    @property
    def endless(self) -> bool:
        return self.last == date.max

    @property
    def end(self) -> datetime:
        return datetime.combine(self.last + _DAY, time(), UTC)


def pad_date_range(days: Days | None) -> Days | None:
    """Add a day on each side, for data partitioned by a different timestamp than the job uses."""
    return days and Days(days.first - _DAY, days.last + _DAY)


def filter_by_days(df: DataFrame, column: str, days: Days | None) -> DataFrame:
    """Return the rows whose timestamp ``column`` falls within the date range."""
    if days is None:
        return df
    df = df.filter(col(column) >= days.start)
    return df if days.endless else df.filter(col(column) < days.end)


def get_max_micros(df: DataFrame, column: str) -> int | None:
    """Return the maximum of ``column``, if any, as epoch microseconds for predicate pushdown."""
    return df.agg(unix_micros(F.max(column))).first()[0]


def get_reference_time(df: DataFrame, column: str) -> datetime:
    """Return a table's as-of time: its latest timestamp, or the current time if it has none."""
    max_micros = get_max_micros(df, column)
    if max_micros is None:
        return datetime.now(UTC)
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=max_micros)
