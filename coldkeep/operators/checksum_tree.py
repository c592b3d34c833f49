"""Find where two copies of a day-partitioned archive differ, from the top down.

Every node (the archive, a year, month or day, an order within a day) has a row count and two
checksums of the rows below it.  Checksums are sums over rows, so a node's are those of its
children added up, and repeated rows count.  Days' sums are stored with each copy; comparing
two copies reads those few rows first and descends to orders only in days that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.operators.publish import days_filter
from coldkeep.session import path_exists

DAY = ["year", "month", "day"]
SUMS = ["rows", "sum_a", "sum_b"]
LEVELS = [("archive", []), ("year", DAY[:1]), ("month", DAY[:2]), ("day", DAY)]
STORED = "year string, month string, day string, rows long, sum_a decimal(38,0), sum_b decimal(38,0), mark string"


def row_sums(columns: list[str]) -> list[Column]:
    """The row count and two sums of 96 bits of each row's SHA-256 over all columns, nulls told apart."""
    text = F.to_json(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit(None)).alias(c) for c in columns]), {"ignoreNullFields": "false"})
    digest = F.sha2(text, 256)

    def total(start: int) -> Column:
        return F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(38,0)"))

    return [F.count("*").alias("rows"), total(1).alias("sum_a"), total(16).alias("sum_b")]


def day_sums(archive: DataFrame) -> DataFrame:
    """Checksums of each stored day."""
    return archive.groupBy(*DAY).agg(*row_sums(archive.columns))


def stored_day_sums(spark: SparkSession, archive: DataFrame, marks: DataFrame, path: str) -> DataFrame:
    """Day checksums kept under ``path``; only days whose mark changed since are computed.

    ``marks(year, month, day, mark)`` names each day's present state, such as its files.
    """
    kept = spark.read.schema(STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED)
    changed = [tuple(r) for r in marks.join(kept, [*DAY, "mark"], "left_anti").select(*DAY).distinct().collect()]
    if changed:
        sums = day_sums(archive.where(days_filter(changed))).join(marks, DAY)
        sums.select(*DAY, *SUMS, "mark").coalesce(1).write.mode("append").parquet(path)
        kept = spark.read.schema(STORED).parquet(path)
    return kept.join(marks, [*DAY, "mark"], "left_semi").dropDuplicates([*DAY, "mark"]).select(*DAY, *SUMS)


def side_by_side(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of both copies for each key of either, and whether their checksums agree."""
    sides = [side.select(*keys, F.struct(*SUMS).alias(name)) for name, side in (("before", before), ("after", after))]
    counts = [F.coalesce(f"{name}.rows", F.lit(0)).alias(f"rows_{name}") for name in ("before", "after")]
    return sides[0].join(sides[1], keys, "full").select(*keys, *counts, F.col("before").eqNullSafe(F.col("after")).alias("matched"))


def differing_nodes(before: DataFrame, after: DataFrame, before_days: DataFrame, after_days: DataFrame, key: str = "order_id") -> DataFrame:
    """The archive node and, below every node that doesn't match, all its children.

    ``level``, the day columns and ``key`` as far as the level goes, ``rows_before``,
    ``rows_after``, ``matched``.  The day tables hold the copies' checksums by day; the copies
    themselves are read only for days that differ.
    """
    days = side_by_side(before_days, after_days, DAY).persist()
    found, parents = [], None
    for level, columns in LEVELS:
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after")]
        nodes = days.groupBy(*columns).agg(*sums, F.coalesce(F.bool_and("matched"), F.lit(True)).alias("matched"))
        if parents is not None:  # one level up: the columns but the last
            differ = parents.where("NOT matched").select(*columns[:-1])
            nodes = nodes.join(differ, columns[:-1], "left_semi") if columns[:-1] else nodes.where(F.lit(differ.count() > 0))
        found.append(nodes.withColumn("level", F.lit(level)))
        parents = nodes
    unlike = [tuple(r) for r in days.where("NOT matched").select(*DAY).collect()]  # bounded by the calendar
    orders = [copy.where(days_filter(unlike)).groupBy(*DAY, key).agg(*row_sums(copy.columns)) for copy in (before, after)]
    found.append(side_by_side(*orders, [*DAY, key]).withColumn("level", F.lit("order")))
    nodes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return nodes.select("level", *DAY, key, "rows_before", "rows_after", "matched")
