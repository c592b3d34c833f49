"""Scalar column helpers: UTC instants, partition values, exact money, canonical text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money as stored, and money totals, which leave room for any realistic sum.
MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"

# An ISO-8601 date-time: T or space separator, optional seconds and fraction, optional Z or offset.
ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"
ISO_DATETIME = rf"^\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?{ISO_ZONE}?$"


def utc(text: str | datetime) -> datetime:
    """Parse an ISO instant such as ``2026-04-02T00:00:00Z`` into an aware UTC datetime."""
    if isinstance(text, datetime):
        value = text
    else:
        value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def collected(value: datetime | None) -> datetime | None:
    """A timestamp collected from Spark (naive, in the Python process's local zone) as UTC."""
    if value is None or value.tzinfo is not None:
        return value
    return value.astimezone(timezone.utc)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def canonical(col: str | Column) -> Column:
    """Trimmed, upper-cased text: the canonical form of statuses and customer ids."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def utc_wall(ts: str | Column) -> Column:
    """A timestamp shifted so that rendering it in the session zone shows its UTC wall
    clock: date parts and dates taken from it are UTC whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(c, F.current_timezone())


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall(ts))


def utc_format(ts: str | Column, pattern: str) -> Column:
    """A timestamp's UTC wall clock formatted with ``pattern`` (e.g. ``yyyy-MM``)."""
    return F.date_format(utc_wall(ts), pattern)


def day_parts(ts: str | Column) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` strings of a timestamp's UTC date."""
    return {
        "year": utc_format(ts, "yyyy"),
        "month": utc_format(ts, "MM"),
        "day": utc_format(ts, "dd"),
    }


def money_sum(col: str | Column) -> Column:
    """Exact sum of a decimal column as ``decimal(38,2)``; 0 for no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def exact_decimal(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse number text (plain or exponent form) into ``decimal(precision, scale)``.

    Null when the text is not a number, does not fit, or would need rounding.
    """
    c = F.col(text) if isinstance(text, str) else text
    wide = c.try_cast("decimal(38,18)")
    narrow = wide.try_cast(f"decimal({precision},{scale})")
    # Decimal places the number needs: those written, less trailing zeros and the exponent.
    plain = F.regexp_replace(F.trim(c), r"[eE].*$|^[+-]", "")
    digits = F.regexp_replace(plain, r"\.", "")
    exponent = F.coalesce(F.regexp_extract(F.trim(c), r"[eE]([+-]?\d+)$", 1).try_cast("int"), F.lit(0))
    places = F.length(F.regexp_extract(plain, r"\.(\d*)$", 1)) - F.length(F.regexp_extract(digits, r"(0*)$", 1)) - exponent
    return F.when((narrow == wide) & ((places <= scale) | digits.rlike("^0*$")), narrow)


def iso_timestamp(text: str | Column) -> Column:
    """Parse ISO-8601 date-time text into a timestamp; no zone means UTC, else null."""
    c = F.col(text) if isinstance(text, str) else text
    zoned = F.when(c.rlike(rf":\d{{2}}(\.\d+)?{ISO_ZONE}$"), c).otherwise(F.concat(c, F.lit("Z")))
    full = F.regexp_replace(zoned, r"([T ]\d{2}:\d{2})([Z+-])", "$1:00$2")  # Spark wants seconds before a zone
    return F.when(c.rlike(ISO_DATETIME), full.try_cast("timestamp"))


def nullsafe_equal(left, right, columns: list[str]) -> Column:
    """Conjunction of null-safe equalities between two frames over ``columns``."""
    cond = None
    for name in columns:
        term = left[name].eqNullSafe(right[name])
        cond = term if cond is None else cond & term
    return cond
