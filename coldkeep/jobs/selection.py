"""Selecting source rows to archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldkeep.functions.columns import utc
from coldkeep.functions.windows import TimeWindow
from coldkeep.operators import selection
from coldkeep.session import use_utc
from coldkeep.sources.tables import Tables


def retention_eligible(spark: SparkSession, folder: str, as_of: str = "2026-07-01T00:00:00Z", retention_days: int = 90) -> DataFrame:
    """Source orders closed at or before ``as_of`` minus the retention period."""
    use_utc(spark)
    cutoff = selection.retention_cutoff(utc(as_of), retention_days)
    return selection.retention_filter(Tables(spark, folder).purchase_orders, "closed_at_utc", cutoff)


def window_order_extract(spark: SparkSession, folder: str, lo: str = "2026-03-26T00:00:00Z", hi: str = "2026-04-02T00:00:00Z") -> DataFrame:
    """Closed orders of one half-open window with their day partition values."""
    use_utc(spark)
    rows = selection.window_filter(Tables(spark, folder).purchase_orders, "closed_at_utc", TimeWindow.of(lo, hi))
    return selection.with_day_partitions(rows, "closed_at_utc")


def window_child_extract(spark: SparkSession, folder: str, lo: str = "2026-03-26T00:00:00Z", hi: str = "2026-04-02T00:00:00Z") -> DataFrame:
    """Order lines of a window's orders, under the parent's day partition."""
    use_utc(spark)
    t = Tables(spark, folder)
    parents = selection.window_filter(t.purchase_orders, "closed_at_utc", TimeWindow.of(lo, hi))
    return selection.children_of(t.order_lines, parents, "order_id", "order_id", "closed_at_utc")
