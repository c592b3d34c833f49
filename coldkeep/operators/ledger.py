"""The append-only batch ledger: latest states, watermarks, continuity and metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldkeep.functions.columns import TOTAL, money_sum, utc_format

# Batch states in the order that settles ties between rows written at the same instant.
STATUS_ORDER = [
    "PLANNED",
    "INGESTING",
    "INGESTED",
    "VALIDATING",
    "FAILED",
    "VALIDATION_FAILED",
    "PUBLISHED",
    "GRACE_PERIOD",
    "PURGING",
    "PURGE_PARTIAL",
    "COMPLETED",
]
# States in which a batch's rows are published and readable.
PUBLISHED_STATES = ["PUBLISHED", "GRACE_PERIOD", "PURGING", "PURGE_PARTIAL", "COMPLETED"]
FAILED_STATES = ["FAILED", "VALIDATION_FAILED"]


def status_rank(col: str = "status") -> Column:
    """Position of a state in ``STATUS_ORDER`` (1-based); 0 for unknown states."""
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col(col))


def latest_status(ledger: DataFrame) -> DataFrame:
    """Current state of every batch from its state-change rows.

    The row with the greatest ``updated_at`` wins; ties go to the later state.
    ``attempts`` counts distinct PLANNED instants; ``legal_hold`` is any row's hold.
    """
    ranking = F.struct(F.col("updated_at"), status_rank())
    latest = F.struct("source_system", "source_entity", "low_watermark", "high_watermark", "status", "updated_at")
    agg = ledger.groupBy("archive_batch_id").agg(
        F.max_by(latest, ranking).alias("_l"),
        F.count_distinct(F.when(F.col("status") == "PLANNED", F.col("updated_at"))).alias("attempts"),
        F.bool_or(F.coalesce(F.col("legal_hold"), F.lit(False))).alias("legal_hold"),
    )
    return agg.select(
        "archive_batch_id",
        "_l.source_system",
        "_l.source_entity",
        "_l.low_watermark",
        "_l.high_watermark",
        "_l.status",
        "_l.updated_at",
        "attempts",
        "legal_hold",
    )


def published_batches(ledger: DataFrame, entity: str | None = None) -> DataFrame:
    """Batches whose latest state is a published one."""
    latest = latest_status(ledger)
    if entity is not None:
        latest = latest.where(F.col("source_entity") == entity)
    return latest.where(F.col("status").isin(PUBLISHED_STATES))


def watermark(ledger: DataFrame, entity: str) -> DataFrame:
    """One row, one column: the end of the entity's last published window (null if none)."""
    return published_batches(ledger, entity).agg(F.max("high_watermark").alias("watermark"))


def published_cursor(ledger: DataFrame, entity: str) -> DataFrame:
    """One row: the largest ``high_watermark`` of any ledger row of ``entity`` written in
    a published state.  A window once published stays archived even if a later purge
    step failed, so the cursor never moves backwards."""
    rows = ledger.where((F.col("source_entity") == entity) & F.col("status").isin(PUBLISHED_STATES))
    return rows.agg(F.max("high_watermark").alias("watermark"))


def watermark_state(ledger: DataFrame) -> DataFrame:
    """Progress cursor, published and failed batch counts per source system and entity."""
    latest = latest_status(ledger)
    published = F.col("status").isin(PUBLISHED_STATES)
    return latest.groupBy("source_system", "source_entity").agg(
        F.max(F.when(published, F.col("high_watermark"))).alias("watermark"),
        F.count_if(published).alias("published_batches"),
        F.count_if(F.col("status").isin(FAILED_STATES)).alias("failed_batches"),
    )


def window_continuity(ledger: DataFrame) -> DataFrame:
    """Gaps, overlaps and nested windows among each entity's batches.

    Windows are ordered by ``low`` (open windows first), ``high`` and batch id; each is
    compared with the largest ``high`` before it.  The ledger grows with the number of
    batches, not with data volume, so one window partition per entity stays small.
    """
    windows = ledger.select("source_system", "source_entity", "archive_batch_id", "low_watermark", "high_watermark").distinct()
    order = Window.partitionBy("source_system", "source_entity").orderBy(
        F.col("low_watermark").asc_nulls_first(), "high_watermark", "archive_batch_id"
    )
    prev = F.max("high_watermark").over(order.rowsBetween(Window.unboundedPreceding, -1))
    w = windows.withColumn("previous_high", prev).where(F.col("previous_high").isNotNull())
    low, high, ph = F.col("low_watermark"), F.col("high_watermark"), F.col("previous_high")
    kind = F.when(high <= ph, "nested").when(low.isNull() | (low < ph), "overlap").when(low > ph, "gap")
    return w.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "source_system", "source_entity", "archive_batch_id", "kind", "low_watermark", "high_watermark", "previous_high"
    )


def first_time_in(ledger: DataFrame, status: str, alias: str) -> DataFrame:
    """Per batch, the earliest ``updated_at`` of its rows in ``status``."""
    return ledger.where(F.col("status") == status).groupBy("archive_batch_id").agg(F.min("updated_at").alias(alias))


def run_metrics(ledger: DataFrame) -> DataFrame:
    """Monthly success rate, publish latency and outcome counts per system and entity."""
    per_batch = ledger.groupBy("archive_batch_id").agg(
        F.min(F.when(F.col("status") == "PLANNED", F.col("updated_at"))).alias("started_at"),
        F.min(F.when(F.col("status") == "PUBLISHED", F.col("updated_at"))).alias("published_at"),
        F.count_distinct(F.when(F.col("status").isin(FAILED_STATES), F.col("updated_at"))).alias("failed_attempts"),
    )
    latest = latest_status(ledger).select("archive_batch_id", "source_system", "source_entity", "status")
    batches = latest.join(per_batch, "archive_batch_id", "inner")
    seconds = F.unix_micros("published_at") - F.unix_micros("started_at")
    return batches.groupBy("source_system", "source_entity", utc_format("started_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("status").isin(PUBLISHED_STATES)).alias("succeeded"),
        F.sum("failed_attempts").cast("bigint").alias("failed_attempts"),
        (F.count_if(F.col("status").isin(PUBLISHED_STATES)) / F.count(F.lit(1))).alias("success_rate"),
        F.avg(seconds / 1_000_000).alias("avg_publish_seconds"),
        F.max("published_at").alias("last_published_at"),
    )


def batch_id(source_system: str, entity: str, lo: datetime | None, hi: datetime) -> Column:
    """A batch id derived only from the system, the entity and the window bounds."""
    lo_us = F.lit("") if lo is None else F.unix_micros(F.lit(lo)).cast("string")
    text = F.concat_ws("|", F.lit(source_system), F.lit(entity), lo_us, F.unix_micros(F.lit(hi)).cast("string"))
    return F.concat(F.lit("b-"), F.substring(F.sha2(text, 256), 1, 20))


def batch_record(batch: DataFrame, key: str, amount: str, date_col: str, source_system: str, entity: str, lo: datetime | None, hi: datetime) -> DataFrame:
    """Ledger record of a planned batch: counts, key and time range, exact totals."""
    return batch.agg(
        F.count(F.lit(1)).alias("source_record_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min(key).alias("min_order_id"),
        F.max(key).alias("max_order_id"),
        F.min(date_col).alias("min_closed_at"),
        F.max(date_col).alias("max_closed_at"),
        money_sum(amount).alias("amount_sum"),
    ).select(
        batch_id(source_system, entity, lo, hi).alias("archive_batch_id"),
        F.lit(source_system).alias("source_system"),
        F.lit(entity).alias("source_entity"),
        F.lit(lo).cast("timestamp").alias("low_watermark"),
        F.lit(hi).alias("high_watermark"),
        "source_record_count",
        "distinct_keys",
        "min_order_id",
        "max_order_id",
        "min_closed_at",
        "max_closed_at",
        F.col("amount_sum").cast(TOTAL).alias("amount_sum"),
        F.lit("PLANNED").alias("status"),
    )


def ledger_row(record: DataFrame, status: str, updated_at: datetime, archive_count: Column | None = None) -> DataFrame:
    """A ledger state row (ledger schema) from a batch record."""
    totals = F.create_map(
        F.lit("row_count"), F.col("source_record_count").cast("string"), F.lit("amount_sum"), F.col("amount_sum").cast("string")
    )
    return record.select(
        "archive_batch_id",
        "source_system",
        "source_entity",
        "low_watermark",
        "high_watermark",
        F.col("source_record_count").cast("bigint").alias("source_record_count"),
        (archive_count if archive_count is not None else F.lit(None)).cast("bigint").alias("archive_record_count"),
        totals.alias("control_totals"),
        F.lit(status).alias("status"),
        F.lit(False).alias("legal_hold"),
        F.lit(updated_at).alias("updated_at"),
        F.lit(None).cast("bigint").alias("purged_record_count"),
        F.lit(None).cast("bigint").alias("purge_conflict_count"),
    )


def published_view(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Archive rows whose batch is currently published; others are hidden."""
    ok = published_batches(ledger).select("archive_batch_id")
    return archive.join(ok, "archive_batch_id", "left_semi").select(*archive.columns)


def ready_to_purge(ledger: DataFrame, entity: str, grace_days: int, as_of: datetime) -> DataFrame:
    """Published batches past their grace period and free of holds."""
    latest = latest_status(ledger).where(
        (F.col("source_entity") == entity) & F.col("status").isin("PUBLISHED", "GRACE_PERIOD") & ~F.col("legal_hold")
    )
    published = first_time_in(ledger, "PUBLISHED", "published_at")
    out = latest.select("archive_batch_id", "source_entity").join(published, "archive_batch_id", "inner")
    out = out.withColumn("grace_ends_at", F.col("published_at") + F.make_dt_interval(F.lit(grace_days)))
    return out.where(F.col("grace_ends_at") <= F.lit(as_of))


def purge_reconcile(ledger: DataFrame, archive: DataFrame, source: DataFrame, entity: str) -> DataFrame:
    """Per purged batch: archived keys deleted from the source, changed, or pending."""
    batches = latest_status(ledger).where(
        (F.col("source_entity") == entity) & F.col("status").isin("COMPLETED", "PURGE_PARTIAL")
    ).select("archive_batch_id")
    keys = archive.join(batches, "archive_batch_id", "left_semi").groupBy("archive_batch_id", "order_id").agg(
        F.max("updated_at_utc").alias("_version")
    )
    live = source.select("order_id", F.col("updated_at_utc").alias("_live"), F.lit(True).alias("_present"))
    state = keys.join(live, "order_id", "left")
    outcome = (
        F.when(F.col("_present").isNull(), "deleted")
        .when(~F.col("_live").eqNullSafe(F.col("_version")), "conflict")
        .otherwise("pending")
    )
    counted = state.groupBy("archive_batch_id").agg(
        F.count_if(outcome == "deleted").alias("deleted"),
        F.count_if(outcome == "conflict").alias("conflicts"),
        F.count_if(outcome == "pending").alias("pending"),
    )
    return batches.join(counted, "archive_batch_id", "left").select(
        "archive_batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("deleted", "conflicts", "pending")]
    )


def batch_count_check(ledger: DataFrame, archive: DataFrame, entity: str) -> DataFrame:
    """Reported archive count of each published batch against the rows it holds."""
    mine = ledger.where(F.col("source_entity") == entity)
    published = mine.where(F.col("status") == "PUBLISHED").select("archive_batch_id").distinct()
    reported = (
        mine.where(F.col("archive_record_count").isNotNull())
        .groupBy("archive_batch_id")
        .agg(F.max_by("archive_record_count", F.struct("updated_at", "archive_record_count")).alias("reported_rows"))
    )
    held = archive.join(published, "archive_batch_id", "left_semi").groupBy("archive_batch_id").agg(
        F.count(F.lit(1)).alias("archive_rows")
    )
    out = published.join(reported, "archive_batch_id", "left").join(held, "archive_batch_id", "left")
    out = out.withColumn("archive_rows", F.coalesce(F.col("archive_rows"), F.lit(0)).cast("bigint"))
    return out.withColumn("matched", F.coalesce(F.col("reported_rows") == F.col("archive_rows"), F.lit(False)))


def control_totals_check(ledger: DataFrame, archive: DataFrame, entity: str) -> DataFrame:
    """Each published batch's recorded control totals against what the archive holds.

    The recorded row count and amount sum come from the batch's latest ledger row that
    carries them; the archive side counts and sums the rows stored under the batch id
    (copies included), so a lost, replayed or altered row shows up as a difference.
    """
    mine = ledger.where(F.col("source_entity") == entity)
    published = mine.where(F.col("status") == "PUBLISHED").select("archive_batch_id").distinct()
    rows_text = F.try_element_at(F.col("control_totals"), F.lit("row_count"))
    amount_text = F.try_element_at(F.col("control_totals"), F.lit("amount_sum"))
    recorded = (
        mine.where(rows_text.isNotNull() | amount_text.isNotNull())
        .select(
            "archive_batch_id",
            rows_text.try_cast("bigint").alias("_rows"),
            amount_text.try_cast(TOTAL).alias("_amount"),
            F.struct("updated_at", status_rank(), rows_text.try_cast("bigint"), amount_text.try_cast(TOTAL)).alias("_order"),
        )
        .groupBy("archive_batch_id")
        .agg(F.max_by(F.struct("_rows", "_amount"), "_order").alias("_r"))
        .select("archive_batch_id", F.col("_r._rows").alias("reported_rows"), F.col("_r._amount").alias("reported_amount"))
    )
    held = archive.join(published, "archive_batch_id", "left_semi").groupBy("archive_batch_id").agg(
        F.count(F.lit(1)).alias("archive_rows"), money_sum("amount").alias("archive_amount")
    )
    out = published.join(recorded, "archive_batch_id", "left").join(held, "archive_batch_id", "left")
    out = out.select(
        "archive_batch_id",
        "reported_rows",
        F.coalesce(F.col("archive_rows"), F.lit(0)).cast("bigint").alias("archive_rows"),
        "reported_amount",
        F.coalesce(F.col("archive_amount"), F.lit(0)).cast(TOTAL).alias("archive_amount"),
    )
    same = (F.col("reported_rows") == F.col("archive_rows")) & (F.col("reported_amount") == F.col("archive_amount"))
    return out.withColumn("matched", F.coalesce(same, F.lit(False)))


def export_backlog(lines: DataFrame, ledger: DataFrame, entity: str) -> DataFrame:
    """Landed exports whose window no published ledger batch of ``entity`` covers yet.

    An export's window is its earliest start and latest end over its lines; a batch
    covers it when it belongs to the same source table and has the same bounds.
    ``batch_status`` is the latest state of the best matching batch (null if none).
    """
    exports = lines.groupBy("source_table", "export_id").agg(
        F.max("export_type").alias("export_type"),
        F.min("export_from").alias("export_from"),
        F.max("export_to").alias("export_to"),
        F.count_distinct("file_key", "line_no").alias("lines"),
    )
    batches = latest_status(ledger).where(F.col("source_entity") == entity).select(
        F.col("source_system").alias("_system"),
        F.col("low_watermark").alias("_low"),
        F.col("high_watermark").alias("_high"),
        F.col("status").alias("_status"),
        F.col("updated_at").alias("_updated"),
        F.col("status").isin(PUBLISHED_STATES).alias("_published"),
    )
    cover = (F.col("source_table") == F.col("_system")) & (F.col("export_to") == F.col("_high")) & F.col("export_from").eqNullSafe(F.col("_low"))
    matched = exports.join(batches, cover, "left")
    per_export = matched.groupBy("source_table", "export_id", "export_type", "export_from", "export_to", "lines").agg(
        F.max_by("_status", F.struct("_published", "_updated", "_status")).alias("batch_status"),
        F.coalesce(F.max("_published"), F.lit(False)).alias("_covered"),
    )
    return per_export.where(~F.col("_covered")).drop("_covered")
