"""Archive closed orders up to a cutoff, read one month back and prove it complete."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldkeep.operators import reports, selection
from coldkeep.operators.publish import write_days
from coldkeep.sources.archive import read_archive
from coldkeep.sources.schemas import ORDER_FIELDS, PARTITION_FIELDS


class MissingKeysError(RuntimeError):
    """Raised when a published key cannot be read back from the archive."""


ROUNDTRIP_SCHEMA = T.StructType(ORDER_FIELDS + PARTITION_FIELDS)


def archive_month_roundtrip(
    spark: SparkSession, orders: DataFrame, cutoff: datetime, year: str, month: str, target: str
) -> DataFrame:
    """Publish closed orders up to ``cutoff`` by day, then summarize one month read back.

    Fails with :class:`MissingKeysError` when any selected order of that month is
    absent from what was read back through the month's partitions.
    """
    selected = selection.with_day_partitions(selection.retention_filter(orders, "closed_at_utc", cutoff), "closed_at_utc")
    write_days(selected, target, mode="overwrite", dynamic=False)
    month_filter = (F.col("year") == year) & (F.col("month") == month)
    back = read_archive(spark, target, ROUNDTRIP_SCHEMA).where(month_filter)
    lost = selected.where(month_filter).select("order_id").join(back.select("order_id"), "order_id", "left_anti")
    sample = [r.order_id for r in lost.orderBy("order_id").limit(10).collect()]
    if sample:
        raise MissingKeysError(f"keys missing from the archive of {year}-{month}: {sample}")
    return reports.status_summary(back)
