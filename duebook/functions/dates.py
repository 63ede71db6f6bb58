"""Date and timestamp helpers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    last_day,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a wall-clock timestamp literal, independent of the session and system time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def ascending_sequence(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive, or null if ``first > last``."""
    return when(first <= last, sequence(first, last))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end on {self.last}"
            )

    def days(self) -> Column:
        """Return an array of all dates in the period."""
        return sequence(lit(self.first), lit(self.last))

    def month_ends(self) -> Column:
        """Return an array of the month-end dates in the period."""
        return F.filter(self.days(), lambda day: day == last_day(day))
