"""Stored day checksums: kept for equal files, renewed for changed days only."""

from __future__ import annotations

from pyspark.sql import functions as F

from coldkeep.operators import checksum_tree as tree
from coldkeep.sources.tables import Tables
from tests.conftest import data_dir


def test_only_changed_days_are_summed_again(spark, scratch):
    archive = Tables(spark, f"{data_dir()}/sf0.001").order_archive
    marks = archive.select(*tree.DAY).distinct().withColumn("mark", F.lit("a"))
    first = tree.stored_day_sums(spark, archive, marks, f"{scratch}/sums")
    n = first.count()
    one = tuple(first.orderBy(*tree.DAY).first())[:3]
    changed = marks.withColumn("mark", F.when(F.concat(*tree.DAY) == "".join(one), "b").otherwise(F.col("mark")))
    # A day counts its repeated rows, so doubling it changes its sums.
    doubled = archive.unionByName(archive.where(F.concat(*tree.DAY) == "".join(one)))
    second = tree.stored_day_sums(spark, doubled, changed, f"{scratch}/sums")
    assert second.count() == n and spark.read.parquet(f"{scratch}/sums").count() == n + 1
    nodes = tree.differing_nodes(archive, doubled, first, second).collect()
    assert {r.level for r in nodes} == {"archive", "year", "month", "day", "order"}
    assert all((r.year, r.month, r.day) == one and r.rows_after == 2 * r.rows_before for r in nodes if r.level == "order")
    assert [r.matched for r in tree.differing_nodes(archive, archive, first, first).collect()] == [True]
    none = archive.limit(0)
    assert [tuple(r)[5:] for r in tree.differing_nodes(none, none, tree.day_sums(none), tree.day_sums(none)).collect()] == [(0, 0, True)]
