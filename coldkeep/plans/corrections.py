"""Repair the archive behind the watermark, where daily windows never look again."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.functions.columns import nullsafe_equal
from coldkeep.functions.windows import on_or_before
from coldkeep.operators import ledger as ledger_ops
from coldkeep.operators import selection
from coldkeep.operators.publish import PARTITIONS, finish_swaps, merge_publish
from coldkeep.operators.verify import restrict_to_keys
from coldkeep.plans.archive import ArchivePaths, append_ledger, raw_path, read_ledger
from coldkeep.session import write_and_read
from coldkeep.sources.schemas import LINE_COLUMNS, ORDER_ARCHIVE, ORDER_ARCHIVE_COLUMNS, ORDER_COLUMNS, ORDER_LINE_ARCHIVE, ORDER_LINE_ARCHIVE_COLUMNS


def orders_to_correct(orders: DataFrame, lines: DataFrame, archive: DataFrame, line_archive: DataFrame, watermark: datetime) -> DataFrame:
    """Orders closed by ``watermark`` that the archive lacks or holds differently.

    ``reason`` is the first that applies: ``late`` (no archived copy), ``changed`` (no copy
    equals the order), ``lines`` (one of its lines has no equal archived line).
    """
    candidates = orders.where(on_or_before("closed_at_utc", watermark)).select(*ORDER_COLUMNS)
    copies = restrict_to_keys(archive.select(*ORDER_COLUMNS), candidates, "order_id")
    held = copies.select("order_id").distinct().withColumn("_held", F.lit(True))
    different = candidates.join(copies, nullsafe_equal(candidates, copies, ORDER_COLUMNS), "left_anti").select("order_id").distinct()
    own = lines.select(*LINE_COLUMNS).join(candidates, "order_id", "left_semi")
    archived = line_archive.select(*LINE_COLUMNS)
    missing = own.join(archived, nullsafe_equal(own, archived, LINE_COLUMNS), "left_anti").select("order_id").distinct()
    flagged = candidates.join(held, "order_id", "left")
    flagged = flagged.join(different.withColumn("_different", F.lit(True)), "order_id", "left").join(missing.withColumn("_missing", F.lit(True)), "order_id", "left")
    reason = F.when(F.col("_held").isNull(), "late").when(F.col("_different"), "changed").when(F.col("_missing"), "lines")
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*ORDER_COLUMNS, "reason")


def rearchive(spark: SparkSession, orders: DataFrame, lines: DataFrame, paths: ArchivePaths, source_system: str, entity: str, watermark: datetime, as_of: datetime) -> DataFrame:
    """Publish the source's version of every order that needs correction; returns those orders.

    All archived copies of such an order, in whatever day, give way to the source row, and its
    lines to the source's.  Archived lines that the source no longer holds stay, under the
    order's day.  The ledger keeps corrections under ``<entity>-corrections``, so the entity's
    watermark stays.  A run that stopped while publishing is finished first, from its raw copy.
    """
    entity = f"{entity}-corrections"
    finish_swaps(spark, paths.parents, ORDER_ARCHIVE)
    finish_swaps(spark, paths.children, ORDER_LINE_ARCHIVE)
    latest = ledger_ops.latest_status(read_ledger(spark, paths.ledger))
    for row in latest.where((F.col("source_entity") == entity) & (F.col("status") == "INGESTED")).select("archive_batch_id").collect():
        _publish(spark, paths, row.archive_batch_id, as_of)

    archive = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents)
    line_archive = spark.read.schema(ORDER_LINE_ARCHIVE).parquet(paths.children)
    batch_id = f"c-{uuid.uuid4().hex[:20]}"
    found = orders_to_correct(orders, lines, archive, line_archive, watermark)
    found = write_and_read(selection.with_day_partitions(found, "closed_at_utc").withColumn("archive_batch_id", F.lit(batch_id)), raw_path(paths, batch_id, "parents"))
    if not found.isEmpty():
        current = selection.children_of(lines, found, "order_id", "order_id", "closed_at_utc")
        kept = line_archive.drop(*PARTITIONS).join(current, "order_item_id", "left_anti")
        kept = selection.children_of(kept, found, "order_id", "order_id", "closed_at_utc")
        write_and_read(current.unionByName(kept).select(*ORDER_LINE_ARCHIVE_COLUMNS), raw_path(paths, batch_id, "children"))
        record = ledger_ops.batch_record(found, "order_id", "amount", "closed_at_utc", source_system, entity, None, watermark)
        append_ledger(ledger_ops.ledger_row(record.withColumn("archive_batch_id", F.lit(batch_id)), "INGESTED", as_of), paths.ledger)
        _publish(spark, paths, batch_id, as_of)
    return found.select(*ORDER_COLUMNS, "reason")


def _publish(spark: SparkSession, paths: ArchivePaths, batch_id: str, as_of: datetime) -> None:
    parents = spark.read.schema(ORDER_ARCHIVE).parquet(raw_path(paths, batch_id, "parents")).select(*ORDER_ARCHIVE_COLUMNS)
    children = spark.read.schema(ORDER_LINE_ARCHIVE).parquet(raw_path(paths, batch_id, "children"))
    merge_publish(spark, children, paths.children, ORDER_LINE_ARCHIVE, ["order_id"], f"{paths.staging}/{batch_id}/children", True)
    merge_publish(spark, parents, paths.parents, ORDER_ARCHIVE, ["order_id"], f"{paths.staging}/{batch_id}/parents", True)
    opened = read_ledger(spark, paths.ledger).where((F.col("archive_batch_id") == batch_id) & (F.col("status") == "INGESTED")).limit(1)
    stored = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).where(F.col("archive_batch_id") == batch_id).count()
    append_ledger(opened.withColumns({"status": F.lit("PUBLISHED"), "updated_at": F.lit(as_of), "archive_record_count": F.lit(stored).cast("long")}), paths.ledger)
