"""Batch ingest of landed key-value export lines into the curated archive.

Steps: skip exports already recorded in the ingest ledger; decode with an explicit
schema; write quarantined lines with their reason; merge the current version of every
item into day partitions; then record the exports whose lines were all good.  An
export with quarantined lines is not recorded, so it is retried, and a replayed export
or a rerun changes nothing because versions are merged by key, never appended.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldkeep.operators import changes
from coldkeep.operators.key_index import KeyIndex
from coldkeep.operators.publish import merge_publish_latest, write_once
from coldkeep.session import path_exists
from coldkeep.sources.exports import ITEM_KEY

CURATED_FIELDS = [
    T.StructField("order_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("export_to", T.TimestampType()),
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
]
CURATED = T.StructType(CURATED_FIELDS)
QUARANTINE_KEY = ["export_id", "file_key", "line_no"]
CURATED_COLUMNS = changes.CONTRACT_COLUMNS + ["year", "month", "day"]
INGEST_LEDGER = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("export_id", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class IngestPaths:
    curated: str
    quarantine: str
    ledger: str
    staging: str


def pending_lines(spark: SparkSession, lines: DataFrame, ledger_path: str) -> DataFrame:
    """Lines of exports not yet recorded as ingested."""
    if not path_exists(spark, ledger_path):
        return lines
    done = spark.read.schema(INGEST_LEDGER).parquet(ledger_path).select("source_table", "export_id").distinct()
    return lines.join(done, ["source_table", "export_id"], "left_anti")


def batch_name(lines: DataFrame) -> str:
    """A name made of the lines themselves: the same lines have the same name in any run.

    Hashes are added up, so a line that landed twice counts twice.
    """
    mark = F.xxhash64("source_table", "export_id", "file_key", "line_no", "record").cast("decimal(38,0)")
    n, total = lines.agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"{n}-{int(total or 0) % 2**96:024x}"


def ingest_batch(spark: SparkSession, lines: DataFrame, paths: IngestPaths, as_of: datetime) -> DataFrame:
    """Ingest one set of export lines; returns the exports recorded in the ledger.

    Quarantine and ledger rows are written once per set of lines, so replaying a set (a
    retried micro-batch) leaves one copy of each.  Exports with bad lines come again with
    every run; lines that are in quarantine already are not added a second time.
    """
    name = batch_name(lines)
    parsed = changes.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    good, bad = changes.split_lines(lines, parsed)
    new_bad = bad
    if path_exists(spark, paths.quarantine):
        held = spark.read.schema(bad.schema).parquet(paths.quarantine).select(*QUARANTINE_KEY).distinct()
        new_bad = bad.join(held, QUARANTINE_KEY, "left_anti").select(*bad.columns)
    new_bad = new_bad.dropDuplicates(QUARANTINE_KEY)
    write_once(spark, f"{paths.quarantine}/batch={name}", new_bad.write.partitionBy("reason").parquet)
    winners = changes.current_versions(good.drop("_image", "source_table", "export_id"))
    curated = changes.with_business_day(winners).select(*[f.name for f in CURATED_FIELDS])
    index = KeyIndex(spark, f"{paths.curated}-keys", paths.curated, CURATED, tuple(ITEM_KEY))
    merge_publish_latest(spark, curated, paths.curated, CURATED, ITEM_KEY, changes.VERSION_ORDER, f"{paths.staging}/{name}", index=index)
    clean = (
        parsed.groupBy("source_table", "export_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(bad.select("source_table", "export_id").distinct(), ["source_table", "export_id"], "left_anti")
        .withColumn("ingested_at", F.lit(as_of))
    )
    write_once(spark, f"{paths.ledger}/batch={name}", clean.write.parquet)
    parsed.unpersist()
    return clean


def ingest_exports(spark: SparkSession, lines: DataFrame, paths: IngestPaths, as_of: datetime) -> DataFrame:
    """Ingest every export line not yet recorded; returns the curated table."""
    pending = pending_lines(spark, lines, paths.ledger)
    ingest_batch(spark, pending, paths, as_of)
    return read_curated(spark, paths.curated)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURATED).parquet(path).select(*CURATED_COLUMNS)
