"""Archive pipelines end to end: bootstrap, daily windows, merges and damaged archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from coldkeep.functions.columns import utc
from coldkeep.functions.windows import TimeWindow
from coldkeep.operators import selection, verify
from coldkeep.plans import archive
from coldkeep.sources.schemas import ORDER_ARCHIVE, ORDER_COLUMNS
from coldkeep.sources.tables import Tables
from tests.conftest import data_dir


def paths_in(root):
    return archive.ArchivePaths(f"{root}/orders", f"{root}/lines", f"{root}/raw", f"{root}/ledger", f"{root}/staging")


def test_bootstrap_then_windows_equal_one_filter_and_keep_split_day(spark, scratch):
    t = Tables(spark, f"{data_dir()}/sf0.01")
    paths = paths_in(scratch)
    cutoff = utc("2025-12-03T13:27:11Z")
    archive.bootstrap(spark, t.purchase_orders, t.order_lines, cutoff, paths, "orders-db", "orders", utc("2025-12-03T14:00:00Z"))
    # Two daily runs: the first window starts mid-day at the bootstrap cutoff.
    for as_of in ("2026-03-05T06:00:00Z", "2026-03-20T06:00:00Z"):
        ledger = archive.read_ledger(spark, paths.ledger)
        archive.daily_window(spark, t.purchase_orders, t.order_lines, ledger, paths, "orders-db", "orders", utc(as_of), 90)
    stored = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents)
    end = selection.daily_window_end(utc("2026-03-20T06:00:00Z"), 90)
    want = selection.retention_filter(t.purchase_orders, "closed_at_utc", end)
    assert stored.count() == want.count() == stored.select("order_id").distinct().count()
    assert stored.select(*ORDER_COLUMNS).exceptAll(want.select(*ORDER_COLUMNS)).count() == 0
    split_day = stored.where((F.col("year") == "2025") & (F.col("month") == "12") & (F.col("day") == "03"))
    source_day = want.where(F.to_date("closed_at_utc") == dt.date(2025, 12, 3))
    assert split_day.count() == source_day.count()
    # Every order line of an archived order is archived under its parent's day.
    lines = spark.read.parquet(paths.children)
    assert lines.join(want.select("order_id"), "order_id", "left_semi").count() == t.order_lines.join(want.select("order_id"), "order_id", "left_semi").count()


def test_rerun_of_a_window_changes_nothing(spark, scratch):
    t = Tables(spark, f"{data_dir()}/sf0.001")
    paths = paths_in(scratch)
    archive.bootstrap(spark, t.purchase_orders, t.order_lines, utc("2025-12-03T13:27:11Z"), paths, "orders-db", "orders", utc("2025-12-03T14:00:00Z"))
    ledger = archive.read_ledger(spark, paths.ledger)
    as_of = utc("2026-07-08T00:00:00Z")
    archive.daily_window(spark, t.purchase_orders, t.order_lines, ledger, paths, "orders-db", "orders", as_of, 90)
    first = sorted(map(tuple, spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).collect()))
    archive.daily_window(spark, t.purchase_orders, t.order_lines, ledger, paths, "orders-db", "orders", as_of, 90)
    assert sorted(map(tuple, spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).collect())) == first


def test_each_kind_of_damage_fails_its_own_check(spark):
    t = Tables(spark, f"{data_dir()}/sf0.01")
    window = TimeWindow.of("2026-03-03T00:00:00Z", "2026-04-01T00:00:00Z")
    src = selection.window_filter(t.purchase_orders, "closed_at_utc", window)
    clean = src.withColumn("archive_batch_id", F.lit("b"))
    lines = t.order_lines.join(src.select("order_id"), "order_id", "left_semi")
    keys = sorted(r.order_id for r in src.select("order_id").collect())

    def checks(arc, arc_lines):
        return {r.check: r.passed for r in verify.verify_window(src, t.order_lines, arc, arc_lines, "order_id", "amount", "order_id").collect()}

    assert all(checks(clean, lines).values())
    dropped = clean.where(F.col("order_id") != keys[0])
    assert checks(dropped, lines)["missing_keys"] is False
    doubled = clean.unionByName(clean.where(F.col("order_id") == keys[1]))
    assert checks(doubled, lines)["overall"] is True
    fewer_lines = lines.where(F.col("order_item_id") != lines.first().order_item_id)
    assert checks(clean, fewer_lines)["child_rows"] is False
    # Offsetting amount changes keep counts and totals equal; only the strict gate sees them.
    offset = clean.withColumn(
        "amount",
        F.when(F.col("order_id") == keys[2], F.col("amount") + 1).when(F.col("order_id") == keys[3], F.col("amount") - 1).otherwise(F.col("amount")),
    )
    assert all(checks(offset, lines).values())
    changed = {r.order_id: r.reason for r in verify.row_mismatches(src, offset, "order_id", ORDER_COLUMNS).collect()}
    assert changed == {keys[2]: "changed", keys[3]: "changed"}


def test_quarantined_rows_block_the_batch(spark, scratch):
    import pytest

    t = Tables(spark, f"{data_dir()}/sf0.01")
    paths = paths_in(scratch)
    archive.bootstrap(spark, t.purchase_orders, t.order_lines, utc("2025-12-03T13:27:11Z"), paths, "orders-db", "orders", utc("2025-12-03T14:00:00Z"))
    before = archive.read_ledger(spark, paths.ledger).count()
    parents_before = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).count()
    ledger = archive.read_ledger(spark, paths.ledger)
    with pytest.raises(archive.BatchBlocked):
        archive.daily_window(
            spark, t.purchase_orders, t.order_lines, ledger, paths, "orders-db", "orders", utc("2026-07-08T00:00:00Z"), 90, quarantine=f"{scratch}/q"
        )
    assert archive.read_ledger(spark, paths.ledger).count() == before
    assert spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents).count() == parents_before
    assert spark.read.parquet(f"{scratch}/q").count() > 0
