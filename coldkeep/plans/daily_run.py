"""One daily run for any entity: archive the next window, verify it, purge it, record it.

An entity is a parent table with its children, named in settings.  The ledger row that moves
the watermark is written only after the published copy has passed its checks, and rows leave
the live tables only after that.  A run that stops after publishing is finished by the next.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.functions.columns import collected, day_parts, nullsafe_equal, utc
from coldkeep.functions.windows import TimeWindow, in_window
from coldkeep.operators import ledger as ledger_ops
from coldkeep.operators.key_marks import split_by_keys
from coldkeep.operators.publish import PARTITIONS, fresh, merge_publish
from coldkeep.operators.selection import daily_window_end
from coldkeep.plans.archive import append_ledger, read_ledger
from coldkeep.plans.purge import VerificationFailed
from coldkeep.session import write_and_read
from coldkeep.sources.snapshots import SnapshotTables

RESULT = "table_name string, window_from timestamp, window_to timestamp, archived_rows long, deleted_rows long, remaining_rows long"


@dataclass(frozen=True)
class Entity:
    """A parent table to archive by date, and its children as ``(table, foreign key)``.

    ``checksum`` is the column whose values must agree in the archive.  ``start`` is the
    watermark of an entity that has no published window yet.
    """

    table: str
    key: str
    date: str
    checksum: str
    children: tuple[tuple[str, str], ...]
    start: str

    def tables(self) -> list[tuple[str, str, str | None]]:
        """Each table with the column that holds the parent's key, and its checksum column."""
        return [(self.table, self.key, self.checksum), *((table, fk, None) for table, fk in self.children)]


def _totals(rows: DataFrame, key: str, checksum: str | None) -> tuple:
    """Rows, and a sum of hashes over keys with their checksum value (parents) or row count (children).

    Hash sums don't depend on the order of rows and take nulls like any other value.
    """
    groups = [key] if checksum is None else [key, checksum]
    counted = rows.groupBy(*groups).agg(F.count("*").alias("_n"))
    return tuple(counted.agg(F.sum("_n"), F.sum(F.xxhash64(*groups, "_n").cast("decimal(38,0)"))).first())


def _window_rows(source: SnapshotTables, entity: Entity, window: TimeWindow) -> dict[str, DataFrame]:
    """Parents of the window and their children, all under the parent's day."""
    date = F.col(entity.date).cast("timestamp")
    parents = source.read(entity.table).where(in_window(date, window))
    days = parents.where(F.col(entity.key).isNotNull()).groupBy(F.col(entity.key).alias("_key")).agg(F.max(date).alias("_date"))
    rows = {entity.table: parents.withColumns(day_parts(date))}
    for table, fk in entity.children:
        live, _ = split_by_keys(source.read(table), fk, days, "_key")
        rows[table] = live.join(days, F.col(fk) == F.col("_key")).select(*live.columns, *[v.alias(k) for k, v in day_parts("_date").items()])
    return rows


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return nullsafe_equal(left, right, left.columns)


def _purge(source: SnapshotTables, entity: Entity, window: TimeWindow, raw: dict[str, DataFrame], manifest: str) -> dict[str, int]:
    """Delete archived parents with their children in one commit; returns deleted rows a table.

    A parent stays, with all of its children, if a row of it or of its children differs from
    what was archived.
    """
    spark, version = source.spark, source.version()
    live = {table: source.read(table) for table, _, _ in entity.tables()}
    inside = F.coalesce(in_window(F.col(entity.date).cast("timestamp"), window), F.lit(False))
    parents, archived = live[entity.table].where(inside), raw[entity.table].drop(*PARTITIONS)
    unchanged = parents.join(archived, _same_row(parents, archived), "left_semi").select(F.col(entity.key).alias("_key")).distinct()
    changed = parents.join(archived, _same_row(parents, archived), "left_anti").select(F.col(entity.key).alias("_changed"))
    for table, fk in entity.children:
        near, _ = split_by_keys(live[table], fk, archived, entity.key)
        rows = near.join(unchanged, F.col(fk) == F.col("_key"), "left_semi")
        copies = raw[table].drop(*PARTITIONS)
        changed = changed.unionByName(rows.join(copies, _same_row(rows, copies), "left_anti").select(F.col(fk).alias("_changed")))
    gone = unchanged.join(changed, F.col("_key").eqNullSafe(F.col("_changed")), "left_anti")
    gone = write_and_read(gone, fresh(manifest))

    left = {entity.table: live[entity.table].join(gone, inside & F.col(entity.key).eqNullSafe(F.col("_key")), "left_anti")}
    for table, fk in entity.children:
        near, others = split_by_keys(live[table], fk, gone, "_key")
        left[table] = near.join(gone, F.col(fk) == F.col("_key"), "left_anti").unionByName(others)
    before = {table: rows.count() for table, rows in live.items()}
    if not gone.isEmpty():
        source.commit(left, version)
    return {table: n - source.read(table).count() for table, n in before.items()}


def daily_run(spark: SparkSession, source: SnapshotTables, entity: Entity, archive: str, as_of: datetime, retention_days: int = 90) -> DataFrame:
    """Archive, verify and purge ``(watermark, midnight(as_of - retention)]`` of one entity.

    Writes under ``archive``: ``raw`` (one copy a batch), ``curated/<table>`` by day, and
    ``ledger``.  Returns, per table, the window, the rows archived and deleted by this run, and
    those left in the source.  Parents without a date never qualify; repeated rows each count.
    If a check fails, :class:`VerificationFailed` is raised, the ledger notes it, and neither
    the source nor the watermark changes.  An empty window writes nothing.
    """
    ledger = f"{archive}/ledger"
    names = [table for table, _, _ in entity.tables()]
    open_batches = ledger_ops.latest_status(read_ledger(spark, ledger)).where((F.col("source_entity") == entity.table) & (F.col("status") == "PUBLISHED"))
    for row in open_batches.select("archive_batch_id", "low_watermark", "high_watermark").collect():
        _finish(spark, source, entity, archive, row.archive_batch_id, TimeWindow(collected(row.low_watermark), collected(row.high_watermark)), as_of)

    mark = collected(ledger_ops.published_cursor(read_ledger(spark, ledger), entity.table).first().watermark) or utc(entity.start)
    window = TimeWindow(mark, daily_window_end(as_of, retention_days))
    archived, deleted = dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    if not window.is_empty():
        rows = _window_rows(source, entity, window)
        batch_id = spark.range(1).select(ledger_ops.batch_id("live", entity.table, window.lo, window.hi)).first()[0]
        attempt = fresh(f"{archive}/raw/archive_batch_id={batch_id}")
        published = {}
        for table in names:
            raw = write_and_read(rows[table].withColumn("archive_batch_id", F.lit(batch_id)), f"{attempt}/{table}")
            curated = f"{archive}/curated/{table}"
            merge_publish(spark, raw, curated, raw.schema, ["archive_batch_id"], f"{archive}/staging/{batch_id}/{table}", True)
            published[table] = spark.read.schema(raw.schema).parquet(curated).where(F.col("archive_batch_id") == batch_id)
        wrong = []
        for table, key, checksum in entity.tables():
            want, got = _totals(rows[table], key, checksum), _totals(published[table], key, checksum)
            archived[table] = got[0] or 0
            if want != got:
                wrong.append(table)
        record = ledger_ops.batch_record(
            rows[entity.table].withColumn("_amount", F.col(entity.checksum).try_cast("decimal(18,2)")), entity.key, "_amount", entity.date, "live", entity.table, window.lo, window.hi
        )
        append_ledger(ledger_ops.ledger_row(record, "VALIDATION_FAILED" if wrong else "PUBLISHED", as_of, F.lit(archived[entity.table])), ledger)
        if wrong:
            raise VerificationFailed(f"the archive differs from the source in {', '.join(wrong)}")
        deleted = _finish(spark, source, entity, archive, batch_id, window, as_of)
    out = [(table, window.lo, max(window.lo, window.hi), archived[table], deleted[table], source.read(table).count()) for table in names]
    return spark.createDataFrame(out, RESULT)


def _finish(spark: SparkSession, source: SnapshotTables, entity: Entity, archive: str, batch_id: str, window: TimeWindow, as_of: datetime) -> dict[str, int]:
    """Purge a published batch and close it in the ledger with what was deleted and what stayed."""
    mine = F.col("archive_batch_id") == batch_id
    copies = {}
    for table, _, _ in entity.tables():
        live = source.read(table)
        curated = spark.read.parquet(f"{archive}/curated/{table}").where(mine)
        copies[table] = curated.select(*live.columns)
    deleted = _purge(source, entity, window, copies, f"{archive}/manifests/{batch_id}")
    # Counted from what is left, so that deletes of a run that stopped before this line are known too.
    left, key = source.read(entity.table), F.col(entity.key)
    archived = copies[entity.table].select(key.alias("_key")).distinct()
    staying = left.where(in_window(F.col(entity.date).cast("timestamp"), window)).join(archived, key.eqNullSafe(F.col("_key")), "left_semi").count()
    batch = read_ledger(spark, f"{archive}/ledger").where(mine & (F.col("status") == "PUBLISHED")).limit(1)
    kept = F.least(F.col("archive_record_count"), F.lit(staying))
    closed = batch.withColumns({
        "status": F.when(kept == 0, "COMPLETED").otherwise("PURGE_PARTIAL"), "updated_at": F.lit(as_of),
        "purged_record_count": (F.col("archive_record_count") - kept).cast("long"), "purge_conflict_count": kept.cast("long"),
    })
    append_ledger(closed, f"{archive}/ledger")
    return deleted
