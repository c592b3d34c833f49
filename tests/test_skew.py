"""A single key, customer or day holding a third of the rows stays correct and spread out."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import os

from pyspark.sql import functions as F

from coldkeep.operators import governance
from coldkeep.operators.dedup import latest_per_key
from coldkeep.operators.publish import write_days

UTC = dt.timezone.utc


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_replayed_key_is_collapsed_before_the_shuffle(spark):
    # Made-up versions: key K0 is replayed in a third of the rows.
    rows = [(f"K{i % 200}", i, f"b{i % 7}") for i in range(3000)] + [("K0", 5000 + i % 3, "b9") for i in range(1500)]
    df = spark.createDataFrame(rows, "order_id string, version int, batch string").repartition(8)
    out = {r.order_id: (r.version, r.batch) for r in latest_per_key(df, ["order_id"], ["version", "batch"]).collect()}
    want = {}
    for k, v, b in rows:
        want[k] = max(want.get(k, (-1, "")), (v, b))
    assert out == want
    assert "partial_max_by" in plan(latest_per_key(df, ["order_id"], ["version", "batch"]))


def test_hot_customer_is_aggregated_before_joining_holds(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    orders = [(f"O{i}", "CUST-HOT" if i % 3 == 0 else f"CUST-{i % 50}", "CLOSED", i % 90 + 1, base) for i in range(3000)]
    odf = spark.createDataFrame(orders, "order_id string, customer_id string, status string, amount int, closed_at_utc timestamp").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")
    )
    holds = spark.createDataFrame(
        [(1, " cust-hot", None, base - dt.timedelta(days=10), None), (2, "CUST-7", "orders", base - dt.timedelta(days=10), None)],
        "hold_id bigint, customer_id string, source_entity string, placed_at timestamp, released_at timestamp",
    )
    got = {r.hold_id: (r.blocked_orders, int(r.blocked_amount)) for r in governance.hold_blocked_rows(holds, odf, "orders", base, base).collect()}
    hot = [o for o in orders if o[1] == "CUST-HOT"]
    seven = [o for o in orders if o[1] == "CUST-7"]
    assert got == {1: (len(hot), sum(o[3] for o in hot)), 2: (len(seven), sum(o[3] for o in seven))}
    text = plan(governance.hold_blocked_rows(holds, odf, "orders", base, base))
    assert "partial_count" in text or "partial_sum" in text


def test_heavy_day_is_split_across_write_tasks(spark, scratch):
    base = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    rows = [(f"O{i}", base + dt.timedelta(days=(i % 60) if i % 3 else 0)) for i in range(6000)]
    df = spark.createDataFrame(rows, "order_id string, closed_at_utc timestamp").withColumns(
        {"year": F.date_format("closed_at_utc", "yyyy"), "month": F.date_format("closed_at_utc", "MM"), "day": F.date_format("closed_at_utc", "dd")}
    )
    write_days(df, os.path.join(scratch, "t"), mode="overwrite", dynamic=False, partitions=8)
    heavy = glob.glob(os.path.join(scratch, "t", "year=2026", "month=03", "day=01", "*.parquet"))
    assert len(heavy) > 1
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == 6000
