"""Relational archive pipelines: bootstrap copy, daily windows and batch publishing.

The rule is archive, then verify, then purge.  Publishing merges into day partitions
(never a blind overwrite), children go under their parent's day, raw copies are kept
per batch, and the ledger row that moves the watermark is appended only after every
write has succeeded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.functions.columns import collected
from coldkeep.functions.windows import TimeWindow
from coldkeep.operators import governance, selection
from coldkeep.operators import ledger as ledger_ops
from coldkeep.operators.publish import days_filter, fresh, merge_publish, touched_days, write_once
from coldkeep.session import path_exists, write_and_read
from coldkeep.sources.archive import landing_scan
from coldkeep.sources.schemas import (
    ARCHIVE_LEDGER,
    PURCHASE_ORDERS,
    LEDGER_COLUMNS,
    ORDER_ARCHIVE,
    ORDER_ARCHIVE_COLUMNS,
    ORDER_COLUMNS,
    ORDER_LINE_ARCHIVE,
    ORDER_LINE_ARCHIVE_COLUMNS,
)


class NoWatermarkError(RuntimeError):
    """The ledger holds no published window for the entity: bootstrap first."""


class BatchBlocked(RuntimeError):
    """The batch holds quarantined rows; nothing was published and the watermark stayed."""


@dataclass(frozen=True)
class ArchivePaths:
    """Where one entity's archive lives: curated parent and child tables, raw copies,
    the ledger and a staging area for merges."""

    parents: str
    children: str
    raw: str
    ledger: str
    staging: str


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVE_LEDGER)
    return spark.read.schema(ARCHIVE_LEDGER).parquet(path)


def append_ledger(rows: DataFrame, path: str) -> None:
    rows.select(*LEDGER_COLUMNS).write.mode("append").parquet(path)


def raw_path(paths: ArchivePaths, batch_id: str, table: str) -> str:
    return f"{paths.raw}/archive_batch_id={batch_id}/{table}"


def publish_batch(
    spark: SparkSession,
    parents: DataFrame,
    lines: DataFrame,
    batch_id: str,
    paths: ArchivePaths,
) -> DataFrame:
    """Write the batch's raw copy once, merge curated parents and children from it, return its parents.

    ``parents`` carry ``year/month/day`` of their business date; the ``lines`` that belong to
    the raw copy's parents get the same.  A rerun of the same batch reuses the raw copy and
    merges the same rows, so it adds nothing.
    """
    stamped = parents.withColumn("archive_batch_id", F.lit(batch_id)).select(*ORDER_ARCHIVE_COLUMNS)
    raw_parents = write_once(spark, raw_path(paths, batch_id, "parents"), stamped.write.parquet)
    stored = spark.read.schema(ORDER_ARCHIVE).parquet(raw_parents)
    children = selection.children_of(lines, stored, "order_id", "order_id", "closed_at_utc")
    raw_children = write_once(spark, raw_path(paths, batch_id, "children"), children.select(*ORDER_LINE_ARCHIVE_COLUMNS).write.parquet)
    merge_publish(spark, stored, paths.parents, ORDER_ARCHIVE, ["order_id"], f"{paths.staging}/{batch_id}/parents")
    merge_publish(
        spark,
        spark.read.schema(ORDER_LINE_ARCHIVE).parquet(raw_children),
        paths.children,
        ORDER_LINE_ARCHIVE,
        ["order_item_id"],
        f"{paths.staging}/{batch_id}/children",
    )
    return stored


def record_batch(
    spark: SparkSession,
    batch: DataFrame,
    paths: ArchivePaths,
    source_system: str,
    entity: str,
    window: TimeWindow,
    status: str,
    updated_at: datetime,
) -> DataFrame:
    """Append the ledger row of a published ``batch``; its archive count is counted in the archive."""
    record = ledger_ops.batch_record(batch, "order_id", "amount", "closed_at_utc", source_system, entity, window.lo, window.hi)
    curated = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).where(days_filter(touched_days(batch)))
    archived = curated.join(batch.select("archive_batch_id").distinct(), "archive_batch_id", "left_semi").count()
    row = ledger_ops.ledger_row(record, status, updated_at, F.lit(archived))
    append_ledger(row, paths.ledger)
    return record


def full_load(spark: SparkSession, orders: DataFrame, date_col: str, cutoff: datetime, landing: str) -> str:
    """One-time copy of rows closed at or before ``cutoff`` to unpartitioned GZIP Parquet.

    A finished load is never replayed: a rerun reuses the completed copy.
    """
    rows = selection.retention_filter(orders, date_col, cutoff)
    return write_once(spark, landing, rows.write.option("compression", "gzip").parquet)


def bootstrap(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    cutoff: datetime,
    paths: ArchivePaths,
    source_system: str,
    entity: str,
    as_of: datetime,
) -> DataFrame:
    """One-time copy of everything closed at or before ``cutoff``, parents and children.

    The cutoff becomes the watermark only through the PUBLISHED ledger row appended
    after both tables are written.  A rerun finds that row and writes nothing.
    """
    window = TimeWindow(None, cutoff)
    batch_id = spark.range(1).select(ledger_ops.batch_id(source_system, entity, None, cutoff)).first()[0]
    done = read_ledger(spark, paths.ledger).where((F.col("archive_batch_id") == batch_id) & (F.col("status") == "PUBLISHED"))
    if done.limit(1).count() == 0:
        landing = full_load(spark, orders, "closed_at_utc", cutoff, f"{paths.raw}/landing/archive_batch_id={batch_id}")
        loaded = landing_scan(spark, landing, "closed_at_utc", PURCHASE_ORDERS)
        parents = selection.with_day_partitions(loaded, "closed_at_utc")
        record_batch(spark, publish_batch(spark, parents, lines, batch_id, paths), paths, source_system, entity, window, "PUBLISHED", as_of)
    return spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).where(F.col("archive_batch_id") == batch_id)


def daily_window(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    ledger: DataFrame,
    paths: ArchivePaths,
    source_system: str,
    entity: str,
    as_of: datetime,
    retention_days: int,
    quarantine: str | None = None,
) -> DataFrame:
    """Archive the window ``(watermark, midnight(as_of - retention)]`` and commit it.

    Fails without a watermark; an empty range writes nothing.  Rows exactly at the
    midnight upper bound land in the day that starts there, and merging keeps the
    other rows of every touched day.  With ``quarantine`` set, rows breaking the
    relational rules are written there with their reason and block the whole batch
    (:class:`BatchBlocked`) before anything is published.  Returns the batch
    (parents with day partitions).
    """
    mark = collected(ledger_ops.published_cursor(ledger, entity).first()["watermark"])
    if mark is None:
        raise NoWatermarkError(f"no published window for {entity}")
    hi = selection.daily_window_end(as_of, retention_days)
    window = TimeWindow(mark, hi)
    cols = ORDER_COLUMNS + ["year", "month", "day"]
    if window.is_empty():
        return spark.createDataFrame([], ORDER_ARCHIVE).select(*cols)
    batch_id = spark.range(1).select(ledger_ops.batch_id(source_system, entity, window.lo, window.hi)).first()[0]
    parents = selection.with_day_partitions(selection.window_filter(orders, "closed_at_utc", window), "closed_at_utc")
    if quarantine is not None:
        bad = governance.order_rule_violations(parents)
        # Each attempt is judged on its own rows, so a batch publishes once its source is mended.
        held = fresh(f"{quarantine}/archive_batch_id={batch_id}")
        if not write_and_read(bad, held, "reason").isEmpty():
            raise BatchBlocked(f"batch {batch_id} has quarantined rows under {held}")
    published = publish_batch(spark, parents, lines, batch_id, paths)
    record_batch(spark, published, paths, source_system, entity, window, "PUBLISHED", as_of)
    return published.select(*cols)


def publish_orders(
    spark: SparkSession, batch: DataFrame, batch_id: str, target: str, staging: str
) -> list[tuple[str, str, str]]:
    """Publish a batch of orders (with day partitions) into an order archive by merge."""
    stamped = batch.withColumn("archive_batch_id", F.lit(batch_id)).select(*ORDER_ARCHIVE_COLUMNS)
    return merge_publish(spark, stamped, target, ORDER_ARCHIVE, ["order_id"], staging)
