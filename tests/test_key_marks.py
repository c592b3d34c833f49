"""Rows are told apart by wanted keys without losing any."""

from __future__ import annotations

from pyspark.sql import functions as F

from coldkeep.operators.key_marks import split_by_keys


def test_rows_with_a_wanted_key_are_all_kept_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 7 != 0, F.col("id") % 10_000).alias("ref"), "id")
    keys = spark.range(0, 10_000, 10).withColumnRenamed("id", "key").union(spark.sql("SELECT CAST(NULL AS LONG)"))
    near, others = split_by_keys(rows, "ref", keys, "key")
    assert sorted(r.id for r in near.union(others).collect()) == list(range(20_000))
    assert others.where("ref % 10 = 0").count() == 0
    wanted = rows.where("ref % 10 = 0").count()
    assert wanted <= near.count() < wanted + 100
    near, others = split_by_keys(rows, "ref", keys.selectExpr("CAST(key AS STRING) AS key"), "key")
    assert (near.count(), others.count()) == (20_000, 0)
