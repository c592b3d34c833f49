"""The daily run on small made-up tables whose names differ from every built-in schema."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coldkeep.functions.columns import utc
from coldkeep.plans import daily_run as plan
from coldkeep.plans.archive import read_ledger
from coldkeep.sources.snapshots import SnapshotTables

TICKETS = plan.Entity("tickets", "ticket", "done", "cost", (("notes", "ticket_ref"),), "2024-01-01T00:00:00Z")
AS_OF = utc("2024-04-10T08:00:00Z")  # less 90 days: the window ends on 11 January


def seeded(spark, scratch):
    source = SnapshotTables(spark, f"{scratch}/live")
    tickets = [
        (1, datetime(2024, 1, 1), 1.5), (2, datetime(2024, 1, 2), None), (3, datetime(2024, 1, 11), 0.1), (3, datetime(2024, 1, 11), 0.1),
        (4, datetime(2024, 1, 11, 1), 2.0), (5, None, 3.0), (None, datetime(2024, 1, 5), 4.0),
    ]
    notes = [(2, "a"), (2, "a"), (3, "b"), (4, "c"), (None, "d"), (9, "e")]
    source.commit({
        "tickets": spark.createDataFrame(tickets, "ticket int, done timestamp, cost double"),
        "notes": spark.createDataFrame(notes, "ticket_ref int, text string"),
    }, 0)
    return source


def figures(result):
    return {r.table_name: (r.archived_rows, r.deleted_rows, r.remaining_rows) for r in result.collect()}


def test_archives_and_deletes_a_window_once(spark, scratch):
    source = seeded(spark, scratch)
    assert figures(plan.daily_run(spark, source, TICKETS, f"{scratch}/a", AS_OF)) == {"tickets": (4, 4, 3), "notes": (3, 3, 3)}
    assert figures(plan.daily_run(spark, source, TICKETS, f"{scratch}/a", AS_OF)) == {"tickets": (0, 0, 3), "notes": (0, 0, 3)}
    stored = spark.read.parquet(f"{scratch}/a/curated/notes").where("text = 'b'").first()
    assert int(stored.day) == 11
    last = read_ledger(spark, f"{scratch}/a/ledger").where("status = 'COMPLETED'").first()
    assert (last.archive_record_count, last.purged_record_count, last.purge_conflict_count) == (4, 4, 0)


def test_failed_check_changes_neither_source_nor_watermark(spark, scratch, monkeypatch):
    source = seeded(spark, scratch)
    publish = plan.merge_publish

    def lossy(spark, batch, *rest):
        return publish(spark, batch.where("cost is not null") if "cost" in batch.columns else batch, *rest)

    monkeypatch.setattr(plan, "merge_publish", lossy)
    with pytest.raises(plan.VerificationFailed):
        plan.daily_run(spark, source, TICKETS, f"{scratch}/a", AS_OF)
    assert source.read("tickets").count() == 7
    monkeypatch.undo()
    assert figures(plan.daily_run(spark, source, TICKETS, f"{scratch}/a", AS_OF))["tickets"] == (4, 4, 3)


def test_next_run_finishes_a_stopped_purge_and_keeps_changed_tickets(spark, scratch, monkeypatch):
    source = seeded(spark, scratch)

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(plan, "_purge", stop)
    with pytest.raises(OSError):
        plan.daily_run(spark, source, TICKETS, f"{scratch}/a", AS_OF)
    monkeypatch.undo()
    notes = source.read("notes")
    source.commit({"notes": notes.unionByName(notes.where("text = 'b'").withColumn("text", F.lit("added later")))}, source.version())
    plan.daily_run(spark, source, TICKETS, f"{scratch}/a", AS_OF)
    left = sorted(r.ticket or 0 for r in source.read("tickets").collect())
    assert left == [1, 3, 3, 4, 5]
    assert source.read("notes").where("ticket_ref = 3").count() == 2
    assert read_ledger(spark, f"{scratch}/a/ledger").where("status = 'PURGE_PARTIAL'").first().purge_conflict_count == 2
