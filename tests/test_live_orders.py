"""Purging and restoring live orders, and correcting the archive, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from coldkeep.functions.columns import utc
from coldkeep.operators import ledger as ledger_ops
from coldkeep.operators.publish import write_days
from coldkeep.operators.selection import with_day_partitions
from coldkeep.plans import corrections, live_orders, maintenance
from coldkeep.plans.archive import ArchivePaths, read_ledger
from coldkeep.sources.schemas import LEGAL_HOLDS, ORDER_ARCHIVE, ORDER_LINE_ARCHIVE, ORDER_LINES, PURCHASE_ORDERS, PURGE_MANIFEST
from coldkeep.sources.snapshots import SnapshotTables

DAY = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
AS_OF = utc("2026-07-08T00:00:00Z")


def order(name, closed=DAY, updated=DAY, customer="c1"):
    return (name, customer, "CLOSED", Decimal("5.00"), "EUR", DAY, closed, updated)


def line(number, name, quantity=1):
    return (number, name, "sku", quantity, Decimal("5.00"))


def live(spark, scratch, orders, lines):
    source = SnapshotTables(spark, f"{scratch}/live")
    source.commit({"purchase_orders": spark.createDataFrame(orders, PURCHASE_ORDERS), "order_lines": spark.createDataFrame(lines, ORDER_LINES)}, 0)
    return source


def archived(spark, scratch, orders, lines):
    paths = ArchivePaths(*(f"{scratch}/{p}" for p in ("orders", "lines", "raw", "ledger", "staging")))
    parents = with_day_partitions(spark.createDataFrame(orders, PURCHASE_ORDERS), "closed_at_utc").withColumn("archive_batch_id", F.lit("b0"))
    write_days(parents.select(*ORDER_ARCHIVE.fieldNames()), paths.parents)
    days = parents.groupBy("order_id").agg(*[F.min(c).alias(c) for c in ("year", "month", "day")])
    rows = spark.createDataFrame(lines, ORDER_LINES).join(days, "order_id").select(*ORDER_LINE_ARCHIVE.fieldNames())
    write_days(rows, paths.children)
    return paths


def test_a_manifest_removes_unchanged_orders_whole_and_once(spark, scratch):
    later = DAY + dt.timedelta(days=1)
    orders = [order("same"), order("touched", updated=later), order("edited"), order("grown"), order("bare"), order("unlisted")]
    source = live(spark, scratch, orders, [line(1, "same"), line(2, "touched"), line(3, "edited", 9), line(4, "grown"), line(5, "grown"), line(6, "unlisted")])
    names = ["same", "touched", "edited", "grown", "bare", "absent"]
    manifest = spark.createDataFrame([(n, DAY, "b1") for n in names], PURGE_MANIFEST)
    listed = spark.createDataFrame([line(1, "same"), line(2, "touched"), line(3, "edited"), line(4, "grown")], ORDER_LINES)

    def apply():
        rows = live_orders.apply_manifest(source, manifest, listed, f"{scratch}/ledger", f"{scratch}/work", AS_OF, batch_size=4).orderBy("batch_no").collect()
        return [tuple(r) for r in rows]

    # In order: absent, bare, edited, grown; same, touched.
    assert apply() == [(0, 4, 1, 0, 2, 1), (1, 2, 1, 1, 1, 0)]
    assert apply() == [(0, 4, 0, 0, 2, 2), (1, 2, 0, 0, 1, 1)]
    assert {r.order_id for r in source.read("purchase_orders").collect()} == {"touched", "edited", "grown", "unlisted"}
    assert {r.order_item_id for r in source.read("order_lines").collect()} == {2, 3, 4, 5, 6}
    recorded = read_ledger(spark, f"{scratch}/ledger").collect()
    assert [(r.status, r.purged_record_count, r.purge_conflict_count) for r in recorded] == [("PURGE_PARTIAL", 3, 3)]


def test_restored_orders_come_back_once_with_their_lines(spark, scratch):
    source = live(spark, scratch, [order("live")], [line(1, "live"), line(7, "live")])
    old = [order("back"), order("back"), order("live"), order("stranger", customer="nobody")]
    paths = archived(spark, scratch, old, [line(2, "back"), line(2, "back"), line(3, "back"), line(3, "back", 8), line(7, "back"), line(4, "live"), line(5, "stranger")])
    orders, lines = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents), spark.read.schema(ORDER_LINE_ARCHIVE).parquet(paths.children)
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    for _ in range(2):
        rows = live_orders.restore_orders(source, orders, lines, customers, f"{scratch}/restores").collect()
        assert sorted((r.order_id, r.line_count) for r in rows) == [("back", 1), ("live", 2)]
    said = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/restores/lines").select("order_item_id", "outcome").distinct().collect()
    assert {tuple(r) for r in said} >= {(2, "restored"), (3, "archive_differs"), (7, "live_exists")}


def test_corrections_replace_copies_in_any_day_and_then_find_nothing(spark, scratch, monkeypatch):
    moved = DAY + dt.timedelta(days=3)
    old = [order("same"), order("moved"), order("moved"), order("short")]
    paths = archived(spark, scratch, old, [line(1, "same"), line(2, "moved"), line(3, "moved"), line(4, "short")])
    orders = spark.createDataFrame([order("same"), order("moved", closed=moved), order("short"), order("new"), order("open", closed=None)], PURCHASE_ORDERS)
    lines = spark.createDataFrame([line(1, "same"), line(2, "moved", 6), line(4, "short"), line(5, "short"), line(6, "new")], ORDER_LINES)

    def correct():
        rows = corrections.rearchive(spark, orders, lines, paths, "db", "orders", utc("2026-04-01T00:00:00Z"), AS_OF).collect()
        return {r.order_id: r.reason for r in rows}

    # The first run stops after the lines; the second finishes it.
    publish = corrections.merge_publish

    def stopping(spark, batch, target, *rest):
        if target == paths.parents:
            raise ConnectionError("stopped")
        return publish(spark, batch, target, *rest)

    monkeypatch.setattr(corrections, "merge_publish", stopping)
    try:
        correct()
    except ConnectionError:
        pass
    monkeypatch.setattr(corrections, "merge_publish", publish)
    assert correct() == {}
    stored = sorted((r.order_id, r.day) for r in spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).collect())
    assert stored == [("moved", "08"), ("new", "05"), ("same", "05"), ("short", "05")]
    found = sorted((r.order_item_id, r.quantity, r.day) for r in spark.read.schema(ORDER_LINE_ARCHIVE).parquet(paths.children).collect())
    assert found == [(1, 1, "05"), (2, 6, "08"), (3, 1, "08"), (4, 1, "05"), (5, 1, "05"), (6, 1, "05")]
    ledger = read_ledger(spark, paths.ledger)
    assert ledger_ops.published_cursor(ledger, "orders").first().watermark is None
    assert [(r.source_record_count, r.archive_record_count) for r in ledger.where("status = 'PUBLISHED'").collect()] == [(3, 3)]


def test_lines_expire_with_their_order_and_only_then(spark, scratch):
    old = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    paths = archived(spark, scratch, [order("old", closed=old), order("both", closed=old), order("both"), order("held", closed=old, customer="h"), order("young")],
                     [line(1, "old"), line(1, "old"), line(2, "both"), line(3, "held"), line(4, "young")])
    holds = spark.createDataFrame([(1, " H ", None, old, None, "x")], LEGAL_HOLDS)

    def expire():
        return [r.order_item_id for r in maintenance.expire_with_lines(spark, paths, holds, "orders", AS_OF, 2, f"{scratch}/audit").collect()]

    assert expire() == [1, 1] and expire() == []
    assert sorted(r.order_item_id for r in spark.read.schema(ORDER_LINE_ARCHIVE).parquet(paths.children).collect()) == [2, 3, 4]
    assert sorted(r.order_id for r in spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).collect()) == ["both", "held", "young"]
