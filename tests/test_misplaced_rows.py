"""Audits that find nothing on a sound archive find the faults of small made-up ones."""

from __future__ import annotations

from datetime import datetime

from coldkeep.operators import verify

DAY = ["2026", "03", "05"]


def test_order_under_the_wrong_day(spark):
    rows = [("a", "b-1", datetime(2026, 3, 5, 9), *DAY), ("b", "b-1", datetime(2026, 3, 6), *DAY)]
    archive = spark.createDataFrame(rows, "order_id string, archive_batch_id string, closed_at_utc timestamp, year string, month string, day string")
    found = verify.partition_date_mismatch(archive, "closed_at_utc").collect()
    assert [(r.order_id, str(r.expected_date)) for r in found] == [("b", "2026-03-06")]


def test_line_without_its_order_in_the_same_day(spark):
    orders = spark.createDataFrame([("a", *DAY)], "order_id string, year string, month string, day string")
    lines = [(1, "a", *DAY), (2, "a", "2026", "03", "06"), (3, "gone", *DAY)]
    lines = spark.createDataFrame(lines, "order_item_id long, order_id string, year string, month string, day string")
    found = verify.orphan_children(lines, orders, "order_id", "order_id", "order_item_id").collect()
    assert sorted(r.order_item_id for r in found) == [2, 3]
