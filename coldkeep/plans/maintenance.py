"""Upkeep of a day-partitioned archive: expiry, summaries, compaction, registration,
scan budgets, inventories and ad-hoc SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldkeep.functions.windows import TimeWindow, day_partition_filter
from coldkeep.operators import governance, reports
from coldkeep.operators.publish import PARTITIONS, clear_days, days_filter, emptied_days, finish_swaps, fresh, swap_days, touched_days, write_days
from coldkeep.plans.archive import ArchivePaths
from coldkeep.session import path_exists, write_and_read
from coldkeep.sources.archive import partition_files
from coldkeep.sources.schemas import ORDER_ARCHIVE, ORDER_LINE_ARCHIVE


def years_before(as_of: datetime, years: int) -> datetime:
    """``as_of`` minus calendar years (29 February falls back to the 28th)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def expire(
    spark: SparkSession,
    archive_path: str,
    schema: T.StructType,
    holds: DataFrame,
    entity: str,
    as_of: datetime,
    retention_years: int,
    audit_path: str,
    staging: str,
    table: str | None = None,
) -> DataFrame:
    """Remove archived rows past retention unless held; returns the audit.

    Only days holding expired rows are rewritten (survivors staged first, then a
    dynamic overwrite); days left empty are cleared and, when the archive is
    registered as ``table``, dropped from the catalog.  The audit is written before
    the archive changes, so a crash leaves a record of what was meant to go.
    """
    finish_swaps(spark, archive_path, schema)
    archive = spark.read.schema(schema).parquet(archive_path)
    audit, survivors_all = governance.expired_rows(archive, holds, entity, as_of, years_before(as_of, retention_years))
    audit.select("order_id", "archive_batch_id", "year", "month", "day").write.mode("errorifexists").parquet(audit_path)
    audited = spark.read.parquet(audit_path)
    emptied = _keep_only(spark, archive_path, schema, survivors_all, touched_days(audited), staging)
    if table is not None:
        unregister_days(spark, table, emptied)
    return audited


def _keep_only(spark: SparkSession, path: str, schema: T.StructType, survivors: DataFrame, days: list[tuple[str, str, str]], staging: str) -> list[tuple[str, str, str]]:
    """Rewrite ``days`` of a table with their ``survivors``; returns the days left empty."""
    if not days:
        return []
    staging = fresh(staging)
    write_days(survivors.where(days_filter(days)), staging, mode="errorifexists", dynamic=False)
    return swap_days(spark, path, schema, staging, days)


def expire_with_lines(
    spark: SparkSession, paths: ArchivePaths, holds: DataFrame, entity: str, as_of: datetime, retention_years: int, audit_path: str
) -> DataFrame:
    """Remove expired orders and the lines of orders that leave entirely; returns the lines' audit.

    An order with a copy that stays, for instance under a hold, keeps all of its lines.  Lines
    go first: a run stopped before the orders went finds them expired again and goes on.
    """
    finish_swaps(spark, paths.parents, ORDER_ARCHIVE)
    finish_swaps(spark, paths.children, ORDER_LINE_ARCHIVE)
    orders = spark.read.schema(ORDER_ARCHIVE).parquet(paths.parents)
    lines = spark.read.schema(ORDER_LINE_ARCHIVE).parquet(paths.children)
    expired, staying = governance.expired_rows(orders, holds, entity, as_of, years_before(as_of, retention_years))
    gone = expired.select("order_id").distinct().join(staying.select("order_id"), "order_id", "left_anti")
    audit = lines.join(gone, "order_id", "left_semi").select("order_item_id", "order_id", *PARTITIONS)
    audit = write_and_read(audit, fresh(f"{audit_path}/lines"))
    survivors = lines.join(audit.select("order_id").distinct(), "order_id", "left_anti")
    _keep_only(spark, paths.children, ORDER_LINE_ARCHIVE, survivors, touched_days(audit), f"{paths.staging}/expiry/lines")
    expire(spark, paths.parents, ORDER_ARCHIVE, holds, entity, as_of, retention_years, fresh(f"{audit_path}/orders"), f"{paths.staging}/expiry/orders")
    return audit


def refresh_summary(spark: SparkSession, archive: DataFrame, summary_path: str, changed_days: list[tuple[str, str, str]] | None = None) -> list:
    """Maintain the stored daily summary; only ``changed_days`` are rewritten.

    With no list every day is written.  Keys are deduplicated over the whole archive
    first, so a key whose latest copy moved updates both the old and the new day.
    """
    summary = reports.daily_summary(archive)
    if changed_days is not None and path_exists(spark, summary_path):
        summary = summary.where(days_filter(changed_days))
        write_days(summary, summary_path, mode="overwrite", dynamic=True)
        clear_days(spark, summary_path, summary.schema, emptied_days(changed_days, summary))
        return changed_days
    write_days(summary, summary_path, mode="overwrite", dynamic=False)
    return []


def file_report(spark: SparkSession, path: str, small_bytes: int) -> DataFrame:
    """File count, median size and small-file ratio per table folder."""
    files = partition_files(spark, path)
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.median("length").cast("bigint").alias("median_bytes"),
        F.coalesce(F.avg((F.col("length") < small_bytes).cast("double")), F.lit(0.0)).alias("small_file_ratio"),
    )


def compact(spark: SparkSession, path: str, schema: T.StructType, staging: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite the days of a day-partitioned table that hold more files than their
    size needs, into files near ``target_bytes``; other days are left untouched.

    Each day's file count becomes its stored bytes over the target (at least one);
    rows are spread over that many files by a hash of all columns, never crossing a
    day.  Returns one report row before and one after, with row counts to show
    nothing was lost.
    """
    finish_swaps(spark, path, schema)
    before = file_report(spark, path, target_bytes // 4).withColumn("phase", F.lit("before"))
    rows_before = spark.read.schema(schema).parquet(path).count()
    before = before.withColumn("rows", F.lit(rows_before)).first().asDict()
    per_day = partition_files(spark, path).groupBy(*PARTITIONS).agg(F.sum("length").alias("_b"), F.count(F.lit(1)).alias("_files"))
    wanted = F.greatest(F.lit(1), F.ceil(F.col("_b") / F.lit(target_bytes))).cast("int")
    # One row per day that needs rewriting: bounded by the calendar, so it is broadcast.
    buckets = per_day.select(*PARTITIONS, wanted.alias("_n"), "_files").where(F.col("_files") > F.col("_n")).drop("_files")
    data = spark.read.schema(schema).parquet(path).join(F.broadcast(buckets), PARTITIONS, "inner")
    spread = data.withColumn("_bucket", F.pmod(F.hash(*[F.col(c) for c in schema.fieldNames()]), F.col("_n")))
    laid = spread.repartition(*PARTITIONS, "_bucket").drop("_n", "_bucket").select(*schema.fieldNames())
    staging = fresh(staging)
    laid.write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(staging)
    swap_days(spark, path, schema, staging, touched_days(buckets))
    after = file_report(spark, path, target_bytes // 4).withColumn("phase", F.lit("after"))
    after = after.withColumn("rows", F.lit(spark.read.schema(schema).parquet(path).count())).first().asDict()
    cols = ["phase", "files", "bytes", "median_bytes", "small_file_ratio", "rows"]
    report = T.StructType(
        [
            T.StructField("phase", T.StringType()),
            T.StructField("files", T.LongType()),
            T.StructField("bytes", T.LongType()),
            T.StructField("median_bytes", T.LongType()),
            T.StructField("small_file_ratio", T.DoubleType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in (before, after)], report)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Register a day-partitioned folder as table ``name`` and make every partition visible.

    Partition values stay zero-padded strings because the schema names them as such.
    Returns one row per registered partition.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    qualified = name if "." in name else f"spark_catalog.default.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({cols}) USING parquet PARTITIONED BY (year, month, day) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    with_files = {f"year={r.year}/month={r.month}/day={r.day}" for r in partition_files(spark, path).select(*PARTITIONS).distinct().collect()}
    empty = [r.partition for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect() if r.partition not in with_files]
    unregister_days(spark, qualified, [tuple(p.split("=")[1] for p in part.split("/")) for part in empty])
    short = name.split(".")[-1]
    return spark.sql(f"SHOW PARTITIONS {qualified}").select(F.lit(short).alias("table_name"), "partition")


def unregister_days(spark: SparkSession, table: str, days: list[tuple[str, str, str]]) -> None:
    """Remove day partitions from a registered external table's catalog entry.

    The table is external, so this changes only the catalog; used for days whose
    folders hold no data files, so the catalog lists exactly the days with rows.
    """
    for y, m, d in days:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (year='{y}', month='{m}', day='{d}')")


def scan_budget(spark: SparkSession, path: str, window: TimeWindow, max_bytes: int) -> DataFrame:
    """Stored bytes a window's day partitions would scan, checked against a cap.

    Only the listing is read (file sizes), pruned to the window's days; the total is
    an upper bound of what a query would read.
    """
    first, last = window.days()
    files = partition_files(spark, path, day_partition_filter(first, last))
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(*PARTITIONS).alias("partitions"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select(
        F.lit(window.lo).alias("window_from"),
        F.lit(window.hi).alias("window_to"),
        "partitions",
        "files",
        "bytes",
        F.lit(max_bytes).cast("bigint").alias("max_bytes"),
        (F.col("bytes") <= max_bytes).alias("within_budget"),
    )


def inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, files and bytes per table and day partition, each file counted once."""
    parts = []
    for name, df in tables.items():
        per_file = df.select(*PARTITIONS, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s")).groupBy(
            *PARTITIONS, "_f", "_s"
        ).agg(F.count(F.lit(1)).alias("_rows"))
        per_day = per_file.groupBy(*PARTITIONS).agg(
            F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("_s").cast("bigint").alias("bytes")
        )
        parts.append(per_day.select(F.lit(name).alias("table_name"), *PARTITIONS, "rows", "files", "bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_sql(spark: SparkSession, sql: str, result_path: str, args: dict | None = None, fmt: str = "parquet") -> DataFrame:
    """Run analyst SQL over registered tables and store the result under ``result_path``.

    Double-quoted names are identifiers, as analysts write them elsewhere; parameters
    are bound by name, never pasted into the text.
    """
    previous = spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers", "false")
    spark.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    try:
        result = spark.sql(sql, args or {})
        result.write.mode("errorifexists").format(fmt).option("header", "true").save(result_path)
    finally:
        spark.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", previous)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").schema(result.schema)
    return reader.load(result_path)
