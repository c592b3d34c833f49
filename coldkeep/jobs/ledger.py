"""Reports over the append-only batch ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldkeep.functions.columns import utc
from coldkeep.operators import alarms, ledger
from coldkeep.session import use_utc
from coldkeep.sources.tables import Tables


def batch_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every archive batch."""
    use_utc(spark)
    return ledger.latest_status(Tables(spark, folder).archive_ledger)


def watermark_state(spark: SparkSession, folder: str) -> DataFrame:
    """Archive progress cursor per source system and entity."""
    use_utc(spark)
    return ledger.watermark_state(Tables(spark, folder).archive_ledger)


def window_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, overlaps and nested windows among each entity's batches."""
    use_utc(spark)
    return ledger.window_continuity(Tables(spark, folder).archive_ledger)


def batch_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly success rate, duration and outcomes per source system and entity."""
    use_utc(spark)
    return ledger.run_metrics(Tables(spark, folder).archive_ledger)


def published_view(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows readers may see: those of currently published batches."""
    use_utc(spark)
    t = Tables(spark, folder)
    return ledger.published_view(t.order_archive, t.archive_ledger)


def batch_count_check(spark: SparkSession, folder: str, entity: str = "orders") -> DataFrame:
    """Reported archive count of each published batch against the archive."""
    use_utc(spark)
    t = Tables(spark, folder)
    return ledger.batch_count_check(t.archive_ledger, t.order_archive, entity)


def batch_control_totals_check(spark: SparkSession, folder: str, entity: str = "orders") -> DataFrame:
    """Recorded row count and amount of each published batch against the archive."""
    use_utc(spark)
    t = Tables(spark, folder)
    return ledger.control_totals_check(t.archive_ledger, t.order_archive, entity)


def export_ingest_backlog(spark: SparkSession, folder: str, entity: str = "kv_orders") -> DataFrame:
    """Landed key-value exports not yet covered by a published ingest batch."""
    use_utc(spark)
    t = Tables(spark, folder)
    return ledger.export_backlog(t.kv_export_lines, t.archive_ledger, entity)


def archive_alarms(spark: SparkSession, folder: str, as_of: str = "2026-07-01T12:00:00Z", order_cycle_days: int = 1) -> DataFrame:
    """Stale sources, failed batches, wrong counts, window gaps and unsafe purges."""
    use_utc(spark)
    return alarms.ledger_alarms(Tables(spark, folder).archive_ledger, utc(as_of), {"orders": order_cycle_days})
