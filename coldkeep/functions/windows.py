"""Half-open time windows and the day-partition filters that prune them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldkeep.functions.columns import utc

# The widest window a single verification may span, in days.
MAX_WINDOW_DAYS = 3660


@dataclass(frozen=True)
class TimeWindow:
    """The window ``(lo, hi]`` on a date column; ``lo=None`` starts before all time."""

    lo: datetime | None
    hi: datetime

    @classmethod
    def of(cls, lo: str | datetime | None, hi: str | datetime) -> "TimeWindow":
        return cls(None if lo is None else utc(lo), utc(hi))

    def is_empty(self) -> bool:
        return self.lo is not None and self.lo >= self.hi

    def days(self) -> tuple[date, date]:
        """First and last UTC day whose partition can hold rows of the window.

        The day of ``hi`` is included: a row at exactly midnight ``hi`` belongs to
        the day that starts there.
        """
        if self.lo is None:
            raise ValueError("an open window has no first day")
        return self.lo.date(), self.hi.date()


def in_window(col: str | Column, window: TimeWindow) -> Column:
    """``lo < col <= hi``; nulls fall out.  Not ``between``, which includes ``lo``."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c <= F.lit(window.hi)
    if window.lo is not None:
        cond = (c > F.lit(window.lo)) & cond
    return c.isNotNull() & cond


def on_or_before(col: str | Column, cutoff: datetime) -> Column:
    """Non-null dates at or before an inclusive cutoff."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c <= F.lit(cutoff))


def day_partition_filter(first: date, last: date, max_days: int = MAX_WINDOW_DAYS) -> Column:
    """Predicate on the ``year``/``month``/``day`` string columns for days ``first..last``.

    It references partition columns only, so on a partitioned archive Spark prunes
    folders; on a flat file the coarse ``year`` range is pushed to the Parquet reader.
    """
    span = (last - first).days + 1
    if span <= 0:
        return F.lit(False)
    if span > max_days:
        raise ValueError(f"window spans {span} days, more than {max_days}")
    lo_text, hi_text = first.isoformat(), last.isoformat()
    coarse = F.col("year").between(f"{first.year:04d}", f"{last.year:04d}")
    exact = F.concat_ws("-", "year", "month", "day").between(lo_text, hi_text)
    return coarse & exact


def month_partition_filter(first: tuple[str, str], last: tuple[str, str]) -> Column:
    """Predicate on ``year``/``month`` partition strings for an inclusive month range."""
    lo_text, hi_text = f"{first[0]}-{first[1]}", f"{last[0]}-{last[1]}"
    coarse = F.col("year").between(first[0], last[0])
    return coarse & F.concat_ws("-", "year", "month").between(lo_text, hi_text)
