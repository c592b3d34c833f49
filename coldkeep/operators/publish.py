"""Publishing to day-partitioned Parquet safely.

Plain Parquet has no MERGE or DELETE, and a dynamic partition overwrite replaces whole
days.  So a batch is merged first: the touched days are read, rows whose key is in the
batch are dropped, the batch is unioned in, and the merged days are written to a
staging folder.  Only then are they copied over the target days.  The swap is written down
beside the target before it starts and after it ends.  If it stops in between, days of the
target may be missing; the next publish first repeats the swap from the staged copy, then
reads the target.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldkeep.operators.key_index import KeyIndex
from coldkeep.session import path_exists

PARTITIONS = ["year", "month", "day"]
SWAPS = T.StructType(
    [
        T.StructField("swap", T.StringType()),
        T.StructField("staged", T.StringType()),
        T.StructField("days", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("done", T.BooleanType()),
    ]
)


def write_days(df: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = True, partitions: int | None = None) -> None:
    """Write ``df`` partitioned by ``year/month/day``.

    Rows are range-partitioned on the day and then on two more columns, so each write
    task holds a contiguous run of days (few files per task), many small days share
    a task, and a day holding a large share of the rows is split across several tasks
    and files instead of one.  ``partitions`` defaults to
    ``spark.sql.shuffle.partitions``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in df.columns if c not in PARTITIONS][:2]
    laid_out = df.repartitionByRange(n, *PARTITIONS, *rest).sortWithinPartitions(*PARTITIONS)
    writer = laid_out.write.mode(mode).partitionBy(*PARTITIONS)
    if mode == "overwrite" and dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def touched_days(batch: DataFrame) -> list[tuple[str, str, str]]:
    """Distinct day partitions of a batch (bounded by the calendar, not by rows)."""
    return [tuple(r) for r in batch.select(*PARTITIONS).distinct().orderBy(*PARTITIONS).collect()]


def days_filter(days: list[tuple[str, str, str]]):
    """Predicate selecting exactly the listed day partitions (prunes folders)."""
    if not days:
        return F.lit(False)
    keys = [f"{y}-{m}-{d}" for y, m, d in days]
    years = sorted({y for y, _, _ in days})
    return F.col("year").isin(years) & F.concat_ws("-", *PARTITIONS).isin(keys)


def merge_days(existing: DataFrame, batch: DataFrame, keys: list[str], days: list[tuple[str, str, str]]) -> DataFrame:
    """The touched days after publishing: their other rows plus the batch's rows."""
    mine = existing.where(days_filter(days))
    kept = mine.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


def merge_publish(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    schema: T.StructType,
    keys: list[str],
    staging: str,
    relocate: bool = False,
) -> list[tuple[str, str, str]]:
    """Merge ``batch`` into the day partitions of ``target`` through ``staging``.

    Days the batch does not touch are left exactly as stored.  With ``relocate``, the
    days holding older copies of the batch's keys are rewritten too, so a key that
    moved to another day keeps a single row.  Returns the rewritten days.
    """
    finish_swaps(spark, target, schema)
    batch = batch.select(*[f.name for f in schema.fields])
    days = set(touched_days(batch))
    exists = path_exists(spark, target)
    if exists:
        existing = spark.read.schema(schema).parquet(target)
        if relocate:
            older = existing.select(*keys, *PARTITIONS).join(batch.select(*keys).distinct(), keys, "left_semi")
            days |= set(touched_days(older))
        days_list = sorted(days)
        merged = merge_days(existing, batch, keys, days_list)
    else:
        # Nothing is stored yet, so nothing can be lost: write the batch in place.
        write_days(batch, target, mode="overwrite", dynamic=True)
        return sorted(days)
    staging = fresh(staging)
    write_days(merged, staging, mode="errorifexists", dynamic=False)
    swap_days(spark, target, schema, staging, days_list)
    return days_list


def merge_publish_latest(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    schema: T.StructType,
    keys: list[str],
    order: list[str],
    staging: str,
    fixed_day: bool = False,
    index: KeyIndex | None = None,
) -> list[tuple[str, str, str]]:
    """Merge ``batch`` so every key keeps only its greatest version by ``order``.

    Stored copies of the batch's keys compete with the batch rows; the days holding
    either the old or the winning copy are rewritten through ``staging``, so a key
    whose business day moved keeps one row and a replayed batch changes nothing.
    Old copies are located by ``index``, which is brought up to date afterwards; without
    one, from the key and partition columns of the whole target.  Full rows are read only
    for the days that hold old copies.  With ``fixed_day`` a key's day never changes (it
    derives from the key), so only the batch's own days are read.
    """
    from coldkeep.operators.dedup import latest_per_key

    finish_swaps(spark, target, schema)
    names = [f.name for f in schema.fields]
    batch = batch.select(*names)
    if not path_exists(spark, target):
        winners = latest_per_key(batch, keys, order)
        write_days(winners, target, mode="overwrite", dynamic=True)
        if index:
            index.refresh()
        return touched_days(spark.read.schema(schema).parquet(target))
    existing = spark.read.schema(schema).parquet(target)
    batch_keys = batch.select(*keys).distinct()
    if fixed_day:
        old_days = touched_days(batch)
    elif index:
        old_days = index.days_of(batch_keys)
    else:
        old_days = touched_days(existing.select(*keys, *PARTITIONS).join(batch_keys, keys, "left_semi"))
    old = existing.where(days_filter(old_days)).join(batch_keys, keys, "left_semi")
    winners = latest_per_key(old.unionByName(batch), keys, order)
    days = sorted(set(old_days) | set(touched_days(winners)))
    kept = existing.where(days_filter(days)).join(batch_keys, keys, "left_anti")
    staging = fresh(staging)
    write_days(kept.unionByName(winners), staging, mode="errorifexists", dynamic=False)
    swap_days(spark, target, schema, staging, days)
    if index:
        index.refresh()
    return days


def swaps_path(target: str) -> str:
    """Where the swaps of ``target`` are written down; beside it, so its readers never see them."""
    return f"{target.rstrip('/')}-swaps"


def swap_days(spark: SparkSession, target: str, schema: T.StructType, staged: str, days: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Replace ``days`` of ``target`` by the complete copy under ``staged``; returns days left empty."""
    swap = uuid.uuid4().hex
    _note_swap(spark, target, (swap, staged, days, False))
    emptied = _copy_days(spark, target, schema, staged, days)
    _note_swap(spark, target, (swap, staged, days, True))
    return emptied


def finish_swaps(spark: SparkSession, target: str, schema: T.StructType) -> int:
    """Repeat swaps of ``target`` that started and never ended; returns how many there were."""
    if not path_exists(spark, swaps_path(target)):
        return 0
    noted = spark.read.schema(SWAPS).parquet(swaps_path(target))
    stopped = noted.groupBy("swap").agg(F.bool_or("done").alias("done"), F.first("staged").alias("staged"), F.first("days").alias("days"))
    rows = stopped.where(~F.col("done")).collect()
    for row in rows:
        days = [tuple(d) for d in row.days]
        _copy_days(spark, target, schema, row.staged, days)
        _note_swap(spark, target, (row.swap, row.staged, days, True))
    return len(rows)


def _note_swap(spark: SparkSession, target: str, row: tuple) -> None:
    spark.createDataFrame([row], SWAPS).coalesce(1).write.mode("append").parquet(swaps_path(target))


def _copy_days(spark: SparkSession, target: str, schema: T.StructType, staged: str, days: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    rows = spark.read.schema(schema).parquet(staged)
    # Each staged file goes to one task, so the target gets no more files than were staged.
    by_file = rows.withColumn("_file", F.xxhash64(F.input_file_name())).repartition(*PARTITIONS, "_file").drop("_file")
    by_file.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(target)
    return clear_days(spark, target, schema, emptied_days(days, rows))


def append_new(df: DataFrame, target: str, schema: T.StructType, keys: list[str]) -> int:
    """Append rows whose ``keys`` are not yet in ``target``; a replay adds nothing."""
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, target):
        fresh = df.join(spark.read.schema(schema).parquet(target).select(*keys), keys, "left_anti")
    fresh = fresh.cache()
    n = fresh.count()
    if n:
        write_days(fresh, target, mode="append", dynamic=False)
    fresh.unpersist()
    return n


def clear_days(spark: SparkSession, target: str, schema: T.StructType, days: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Replace the listed day partitions of ``target`` with no rows.

    A dynamic overwrite leaves a partition alone when no row is written to it, so an
    emptied day is overwritten explicitly: ``INSERT OVERWRITE ... PARTITION (...)``
    with a static partition and an empty query, through a temporary external table
    over ``target`` (dropping it keeps the data).
    """
    if not days:
        return []
    name = f"coldkeep_clear_{uuid.uuid4().hex[:12]}"
    data_fields = [f for f in schema.fields if f.name not in PARTITIONS]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    empty = f"{name}_rows"
    spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(empty)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (year, month, day) LOCATION '{target}'")
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key, "static")
    spark.conf.set(mode_key, "static")
    try:
        select = ", ".join(f"`{f.name}`" for f in data_fields)
        for y, m, d in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (year='{y}', month='{m}', day='{d}') SELECT {select} FROM {empty}")
    finally:
        spark.conf.set(mode_key, previous)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(empty)
    return days


def emptied_days(days: list[tuple[str, str, str]], survivors: DataFrame) -> list[tuple[str, str, str]]:
    """The listed days that keep no row in ``survivors`` (a bounded, calendar-sized list)."""
    kept = {tuple(r) for r in survivors.select(*PARTITIONS).distinct().collect()}
    return [d for d in days if tuple(d) not in kept]


def fresh(path: str) -> str:
    """A new, unused folder under ``path`` for data staged by this run."""
    return f"{path.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def completed_attempt(spark: SparkSession, base: str) -> str | None:
    """The folder of an earlier attempt under ``base`` that finished writing, if any."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if not found:
        return None
    return sorted(str(f.getPath().getParent().toString()) for f in found)[0]


def write_once(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """Write a batch's immutable copy once: reuse a finished attempt, else write a new one.

    An interrupted attempt is left where it is and ignored; nothing is deleted.
    Returns the folder holding the finished copy.
    """
    done = completed_attempt(spark, base)
    if done is not None:
        return done
    path = f"{base.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"
    write(path)
    return path
