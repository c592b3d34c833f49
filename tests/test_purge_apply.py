"""Applying stored purge manifests to a database (SQLite stands in for the source)."""

from __future__ import annotations

import os
import sqlite3

import pytest
from pyspark.sql import functions as F

from coldkeep.functions.windows import TimeWindow
from coldkeep.operators import purge, selection, verify
from coldkeep.plans import purge as purge_plan
from coldkeep.sources.schemas import LINE_COLUMNS
from coldkeep.sources.tables import Tables
from tests.conftest import data_dir

WINDOW = TimeWindow.of("2026-03-03T00:00:00Z", "2026-04-01T00:00:00Z")
TS = "%Y-%m-%d %H:%M:%S.%f"


def load_source(spark, folder, db):
    t = Tables(spark, folder)
    orders = t.purchase_orders.toPandas()
    lines = t.order_lines.toPandas()
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE purchase_orders (order_id TEXT PRIMARY KEY, closed_at_utc TEXT, updated_at_utc TEXT)")
    con.execute("CREATE TABLE order_lines (order_item_id INTEGER PRIMARY KEY, order_id TEXT)")
    def fmt(v):
        return None if v is None or v != v else v.strftime(TS)

    con.executemany(
        "INSERT INTO purchase_orders VALUES (?, ?, ?)",
        [(r.order_id, fmt(r.closed_at_utc), fmt(r.updated_at_utc)) for r in orders.itertuples()],
    )
    con.executemany("INSERT INTO order_lines VALUES (?, ?)", [(int(r.order_item_id), r.order_id) for r in lines.itertuples()])
    con.commit()
    con.close()


def counts(db):
    con = sqlite3.connect(db)
    out = {t: con.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in ("purchase_orders", "order_lines")}
    con.close()
    return out


def clean_archive(t):
    """An archive that holds exactly the source rows of the window."""
    parents = selection.with_day_partitions(selection.window_filter(t.purchase_orders, "closed_at_utc", WINDOW), "closed_at_utc")
    archive = parents.withColumn("archive_batch_id", F.lit("b-test"))
    lines = selection.children_of(t.order_lines, parents, "order_id", "order_id", "closed_at_utc")
    return parents, archive, lines


def manifest_for(t, parents, archive, line_archive):
    return purge.window_manifest(
        parents.drop("year", "month", "day"), t.order_lines, archive, line_archive,
        "order_id", "order_id", "order_item_id", LINE_COLUMNS, ["amount", "updated_at_utc"], "purchase_orders", "order_lines",
    )


def test_failed_gate_deletes_nothing(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    db = os.path.join(scratch, "source.db")
    load_source(spark, folder, db)
    before = counts(db)
    t = Tables(spark, folder)
    parents = selection.window_filter(t.purchase_orders, "closed_at_utc", WINDOW)
    archive = selection.window_filter(t.order_archive, "closed_at_utc", WINDOW).where(F.col("order_id") != parents.first().order_id)
    gate = verify.verify_window(parents, t.order_lines, archive, t.order_line_archive, "order_id", "amount", "order_id")
    manifest = manifest_for(t, parents, archive, t.order_line_archive)
    with pytest.raises(purge_plan.VerificationFailed):
        purge_plan.apply_window_purge(spark, gate, manifest, f"{scratch}/m", lambda: sqlite3.connect(db, timeout=60))
    assert counts(db) == before


def test_crash_then_retry_loses_and_duplicates_nothing(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    db = os.path.join(scratch, "source.db")
    load_source(spark, folder, db)
    t = Tables(spark, folder)
    parents, archive, line_archive = clean_archive(t)
    gate = verify.verify_window(parents.drop("year", "month", "day"), t.order_lines, archive, line_archive, "order_id", "amount", "order_id")
    manifest = manifest_for(t, parents, archive, line_archive)
    planned = manifest.where(F.col("action") == "delete").groupBy("table_name").count().collect()
    planned = {r.table_name: r["count"] for r in planned}
    # An order changed after verification must survive the purge with all of its lines.
    changed = line_archive.orderBy("order_id").first().order_id
    own_lines = t.order_lines.where(F.col("order_id") == changed).count()
    con = sqlite3.connect(db)
    con.execute("UPDATE purchase_orders SET updated_at_utc = '2099-01-01 00:00:00.000000' WHERE order_id = ?", (changed,))
    con.commit()
    con.close()
    before = counts(db)
    marker = os.path.join(scratch, "crashed")

    def flaky():
        conn = sqlite3.connect(db, timeout=60)
        if not os.path.exists(marker):
            open(marker, "w").close()
            conn.close()
            raise ConnectionError("simulated crash before a batch")
        return conn

    with pytest.raises(Exception):
        purge_plan.apply_window_purge(spark, gate, manifest, f"{scratch}/m", flaky, batch_size=3)
    result = purge_plan.apply_window_purge(spark, gate, manifest, f"{scratch}/m", lambda: sqlite3.connect(db, timeout=60), batch_size=3)
    after = counts(db)
    assert before["purchase_orders"] - after["purchase_orders"] == planned.get("purchase_orders", 0) - 1
    assert before["order_lines"] - after["order_lines"] == planned.get("order_lines", 0) - own_lines and own_lines > 0
    con = sqlite3.connect(db)
    assert con.execute("SELECT count(*) FROM purchase_orders WHERE order_id = ?", (changed,)).fetchone()[0] == 1
    con.close()
    assert result.deleted_rows <= planned.get("purchase_orders", 0)


def test_purge_is_recorded_in_the_ledger(spark, scratch):
    import datetime as dt

    from coldkeep.operators import ledger

    folder = f"{data_dir()}/sf0.001"
    db = os.path.join(scratch, "source.db")
    load_source(spark, folder, db)
    t = Tables(spark, folder)
    parents, archive, line_archive = clean_archive(t)
    gate = verify.verify_window(parents.drop("year", "month", "day"), t.order_lines, archive, line_archive, "order_id", "amount", "order_id")
    manifest = manifest_for(t, parents, archive, line_archive)
    planned = manifest.where((F.col("table_name") == "purchase_orders") & (F.col("action") == "delete")).count()
    changed = parents.orderBy("order_id").first().order_id
    con = sqlite3.connect(db)
    con.execute("UPDATE purchase_orders SET updated_at_utc = '2099-01-01 00:00:00.000000' WHERE order_id = ?", (changed,))
    con.commit()
    con.close()
    result = purge_plan.apply_window_purge(spark, gate, manifest, f"{scratch}/m", lambda: sqlite3.connect(db, timeout=60))
    batch = t.archive_ledger.where(F.col("source_entity") == "orders").orderBy(F.desc("updated_at")).limit(1)
    row = purge_plan.purge_ledger_row(spark, batch, result, planned, dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc))
    got = row.first()
    assert got.status == "PURGE_PARTIAL" and got.purged_record_count == planned - 1 and got.purge_conflict_count == 1
    latest = ledger.latest_status(t.archive_ledger.unionByName(row))
    assert latest.where(F.col("archive_batch_id") == got.archive_batch_id).first().status == "PURGE_PARTIAL"


def test_order_with_an_unlisted_line_stays_whole(spark, scratch):
    db = os.path.join(scratch, "source.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE purchase_orders (order_id TEXT PRIMARY KEY, updated_at_utc TEXT)")
    con.execute("CREATE TABLE order_lines (order_item_id INTEGER PRIMARY KEY, order_id TEXT)")
    con.executemany("INSERT INTO purchase_orders VALUES (?, 'v1')", [("a",), ("b",), ("c",)])
    con.executemany("INSERT INTO order_lines VALUES (?, ?)", [(1, "a"), (2, "b"), (3, "b")])
    con.commit()
    rows = spark.createDataFrame([("a", "v1", [1]), ("b", "v1", [2]), ("c", "v1", None)], "order_id string, guard string, lines array<bigint>")
    assert purge.apply_order_deletes(rows, lambda: sqlite3.connect(db, timeout=60), "updated_at_utc = ?") == (2, 1)
    assert con.execute("SELECT order_id, order_item_id FROM order_lines").fetchall() == [("b", 2), ("b", 3)]
    con.close()


def test_archive_verify_purge_cycle(spark, scratch):
    from coldkeep.functions.columns import utc
    from coldkeep.plans import archive as archive_plan
    from coldkeep.sources.schemas import ORDER_ARCHIVE

    folder = f"{data_dir()}/sf0.001"
    db = os.path.join(scratch, "source.db")
    load_source(spark, folder, db)
    t = Tables(spark, folder)
    cutoff = utc("2025-12-03T13:27:11Z")
    paths = archive_plan.ArchivePaths(*(f"{scratch}/{p}" for p in ("orders", "lines", "raw", "ledger", "staging")))
    archive_plan.bootstrap(spark, t.purchase_orders, t.order_lines, cutoff, paths, "orders-db", "orders", utc("2025-12-03T14:00:00Z"))
    arc = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents)
    lines = spark.read.parquet(paths.children)
    manifest = purge.cutoff_manifest(
        t.purchase_orders, t.order_lines, arc, lines, "order_id", "order_id", "order_item_id", "closed_at_utc", cutoff, "purchase_orders", "order_lines"
    )
    dry = purge_plan.apply_cutoff_purge(spark, t.purchase_orders, arc, manifest, f"{scratch}/m", cutoff, None)
    assert dry.dry_run and dry.skipped_rows == 0
    before = counts(db)
    done = purge_plan.apply_cutoff_purge(spark, t.purchase_orders, arc, manifest, f"{scratch}/m", cutoff, lambda: sqlite3.connect(db, timeout=60), dry_run=False)
    after = counts(db)
    assert before["purchase_orders"] - after["purchase_orders"] == done.deleted_rows == dry.deleted_rows
    assert before["order_lines"] - after["order_lines"] == done.deleted_child_rows == dry.deleted_child_rows
    con = sqlite3.connect(db)
    left = con.execute("SELECT count(*) FROM purchase_orders WHERE closed_at_utc IS NOT NULL AND closed_at_utc <= ?", (cutoff.strftime(TS),)).fetchone()[0]
    kept = {r[0] for r in con.execute("SELECT order_id FROM purchase_orders").fetchall()}
    con.close()
    assert left == 0
    gone = {r.order_id for r in t.purchase_orders.select("order_id").collect()} - kept
    assert gone <= {r.order_id for r in arc.select("order_id").collect()}
