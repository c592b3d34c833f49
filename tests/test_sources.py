"""Readers: raw export files, landing folders, JDBC arguments; repeatable checksums."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from coldkeep.operators import verify
from coldkeep.sources.archive import landing_scan
from coldkeep.sources.jdbc import JdbcSource, day_predicates, jdbc_scan


def test_landing_scan_requires_the_date_column(spark, scratch):
    spark.range(3).write.parquet(os.path.join(scratch, "landing", "batch-1"))
    assert landing_scan(spark, os.path.join(scratch, "landing"), "id").count() == 3
    with pytest.raises(ValueError):
        landing_scan(spark, os.path.join(scratch, "landing"), "closed_at_utc")


def test_jdbc_arguments_are_checked(spark):
    src = JdbcSource("jdbc:none://unused")
    with pytest.raises(ValueError):
        jdbc_scan(spark, src, "t", partition_column="id", predicates=["id < 5"])
    with pytest.raises(ValueError):
        jdbc_scan(spark, src, "t", partition_column="id", lower_bound=0)
    preds = day_predicates("closed_at_utc", ["2026-03-01", "2026-03-02"])
    assert len(preds) == 2 and "2026-03-02 00:00:00" in preds[1]


def test_checksums_catch_offsetting_changes(spark):
    rows = [("a", 10), ("b", 20), ("c", None)]
    base = verify.checksum_totals(spark.createDataFrame(rows, "k string, v int"), ["k", "v"]).first()
    shuffled = verify.checksum_totals(spark.createDataFrame(rows[::-1], "k string, v int").repartition(3), ["k", "v"]).first()
    offset = verify.checksum_totals(spark.createDataFrame([("a", 11), ("b", 19), ("c", None)], "k string, v int"), ["k", "v"]).first()
    assert base == shuffled
    assert base.rows == offset.rows and base.checksum != offset.checksum


def test_archived_keys_refuses_above_its_limit(spark):
    df = spark.createDataFrame([(f"k{i}", dt.datetime(2026, 1, 1)) for i in range(20)], "order_id string, closed_at_utc timestamp")
    assert verify.archived_keys(df, "order_id", "closed_at_utc", dt.datetime(2026, 2, 1), limit=50).count() == 20
    with pytest.raises(ValueError):
        verify.archived_keys(df, "order_id", "closed_at_utc", dt.datetime(2026, 2, 1), limit=10)
