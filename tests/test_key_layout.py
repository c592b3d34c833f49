"""Joins and groups over the keyed archive leave the archive side in place."""

from __future__ import annotations

from coldkeep.operators import reports
from coldkeep.plans.key_layout import store_by_key
from coldkeep.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_dir


def exchanges_over(plan: str, table: str) -> int:
    """Exchanges between the scan of ``table`` and the top of a printed physical plan."""
    lines = plan.splitlines()
    at = next(k for k, line in enumerate(lines) if "FileScan" in line and table in line)
    depth, found = len(lines[at]) - len(lines[at].lstrip(" :+-*()0123456789")), 0
    for line in reversed(lines[:at]):
        own = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if own < depth:
            depth, found = own, found + ("Exchange" in line)
    return found


def test_archive_side_is_not_shuffled(spark, scratch):
    t = Tables(spark, f"{data_dir()}/sf0.001")
    half = t.order_archive.where("month < '07'"), t.order_archive.where("month >= '07'")
    table = store_by_key(half[0], f"{scratch}/by_key", buckets=8)
    assert store_by_key(half[1], f"{scratch}/by_key", buckets=8, table=table) == table
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a live table too large to broadcast
    try:
        union = reports.hot_cold_union(t.purchase_orders, spark.table(table))
        plan = union._jdf.queryExecution().executedPlan().toString()
        flat = reports.hot_cold_union(t.purchase_orders, t.order_archive)
        assert exchanges_over(plan, table) == 0
        assert exchanges_over(flat._jdf.queryExecution().executedPlan().toString(), "order_archive.parquet") > 0
        assert sorted(spark_rows(union), key=str) == sorted(spark_rows(flat), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
