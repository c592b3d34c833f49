"""Alarms that the batch ledger raises on its own: what an operator on duty must look at."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.operators.ledger import FAILED_STATES, latest_status, window_continuity


def stale_entities(ledger: DataFrame, as_of: datetime, cycle_days: dict[str, int], other_days: int = 7) -> DataFrame:
    """Entities that published nothing within one cycle before ``as_of``, with their last publish."""
    published = F.max(F.when(F.col("status") == "PUBLISHED", F.col("updated_at"))).alias("since")
    last = ledger.groupBy("source_system", "source_entity").agg(published)
    due = F.lit(as_of - timedelta(days=other_days))
    for entity, days in cycle_days.items():
        due = F.when(F.col("source_entity") == entity, F.lit(as_of - timedelta(days=days))).otherwise(due)
    return last.where(F.col("since").isNull() | (F.col("since") < due))


def batch_alarms(ledger: DataFrame) -> DataFrame:
    """Failed batches, wrong counts, gaps before a batch and unsafe purges; one row per alarm.

    A purge is unsafe if it began before the batch was published, or if any row of the batch
    carries a legal hold.  Of several rows with counts the newest decide.  Rows written twice
    raise no second alarm.
    """
    differs = F.col("source_record_count") != F.col("archive_record_count")
    facts = ledger.groupBy("archive_batch_id").agg(
        F.max(F.when(differs.isNotNull(), F.struct("updated_at", differs.alias("differs")))).alias("counted"),
        F.min(F.when(F.col("status") == "PURGING", F.col("updated_at"))).alias("purging_at"),
        F.min(F.when(F.col("status") == "PUBLISHED", F.col("updated_at"))).alias("published_at"),
    )
    gaps = window_continuity(ledger).where("kind = 'gap'").groupBy("archive_batch_id").agg(F.min("previous_high").alias("gap_from"))
    batches = latest_status(ledger).join(facts, "archive_batch_id").join(gaps, "archive_batch_id", "left")
    in_time = F.coalesce(F.col("published_at") < F.col("purging_at"), F.lit(False))
    raised = {
        "failed": F.when(F.col("status").isin(FAILED_STATES), F.col("updated_at")),
        "count_mismatch": F.when(F.col("counted.differs"), F.col("counted.updated_at")),
        "gap": F.col("gap_from"),
        "unsafe_purge": F.when(~in_time | F.col("legal_hold"), F.col("purging_at")),
    }
    alarms = F.array(*(F.struct(F.lit(name).alias("alarm"), since.alias("since")) for name, since in raised.items()))
    found = batches.select("source_system", "source_entity", "archive_batch_id", F.inline(alarms))
    return found.where(F.col("since").isNotNull())


def ledger_alarms(ledger: DataFrame, as_of: datetime, cycle_days: dict[str, int], other_days: int = 7) -> DataFrame:
    """All alarms at ``as_of``; stale entities name no batch."""
    stale = stale_entities(ledger, as_of, cycle_days, other_days)
    stale = stale.withColumns({"alarm": F.lit("stale"), "archive_batch_id": F.lit(None).cast("string")})
    return batch_alarms(ledger).unionByName(stale).select("alarm", "source_system", "source_entity", "archive_batch_id", "since")
