"""Version history of exported items against their current state and past times."""

from __future__ import annotations

import datetime as dt
from coldkeep.operators.item_versions import items_at


def test_items_are_read_as_they_were(spark):
    """Invented item with two versions, deleted later, and a second one whose times overlap."""
    def at(day):
        return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) if day else None

    rows = [("a", 1, 1, 3, "new"), ("a", 2, 3, 8, "paid"), ("b", 1, 2, 6, "new"), ("b", 2, 4, None, "paid")]
    versions = spark.createDataFrame(
        [(k, at(1), n, at(lo), at(hi), s) for k, n, lo, hi, s in rows], "order_id string, created_at timestamp, version_no int, valid_from timestamp, valid_to timestamp, status string"
    )
    seen = {day: {(r.order_id, r.status) for r in items_at(versions, at(day)).collect()} for day in (1, 3, 5, 8)}
    assert seen == {1: {("a", "new")}, 3: {("a", "paid"), ("b", "new")}, 5: {("a", "paid"), ("b", "paid")}, 8: {("b", "paid")}}
