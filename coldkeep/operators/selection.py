"""Selecting rows to archive: retention cutoffs, half-open windows, child extracts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.functions.columns import day_parts
from coldkeep.functions.windows import TimeWindow, in_window, on_or_before


def retention_cutoff(as_of: datetime, retention_days: int) -> datetime:
    """``as_of`` minus N periods of 24 hours, not rounded to a day."""
    return as_of - timedelta(days=retention_days)


def daily_window_end(as_of: datetime, retention_days: int) -> datetime:
    """UTC midnight of ``as_of`` minus the retention: the upper bound of a daily window."""
    end = as_of - timedelta(days=retention_days)
    return end.replace(hour=0, minute=0, second=0, microsecond=0)


def retention_filter(df: DataFrame, date_col: str, cutoff: datetime) -> DataFrame:
    """Rows whose non-null date is at or before ``cutoff``."""
    return df.where(on_or_before(date_col, cutoff))


def window_filter(df: DataFrame, date_col: str, window: TimeWindow) -> DataFrame:
    """Rows with ``lo < date <= hi``; adjacent windows split rows exactly."""
    return df.where(in_window(date_col, window))


def with_day_partitions(df: DataFrame, date_col: str) -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day`` of the business date (UTC)."""
    return df.withColumns(day_parts(date_col))


def children_of(children: DataFrame, parents: DataFrame, fk: str, pk: str, date_col: str) -> DataFrame:
    """Child rows of ``parents``, placed under the parent's day partition.

    The parent key is unique, so the inner join neither drops nor repeats children.
    The parent's date itself is not carried over.
    """
    parent_days = parents.select(F.col(pk).alias(fk), *[v.alias(k) for k, v in day_parts(date_col).items()])
    return children.join(parent_days, fk, "inner").select(*children.columns, "year", "month", "day")
