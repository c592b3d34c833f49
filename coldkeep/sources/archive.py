"""Readers over day-partitioned archives (``.../year=YYYY/month=MM/day=DD/``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldkeep.functions.windows import TimeWindow, day_partition_filter, in_window
from coldkeep.session import path_exists
from coldkeep.sources.schemas import ORDER_ARCHIVE


def read_archive(spark: SparkSession, path: str, schema: T.StructType = ORDER_ARCHIVE) -> DataFrame:
    """Read an archive with its explicit schema, partition values as strings.

    A missing archive is an error, never an empty result: a verification that read
    nothing must not pass.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"archive not found: {path}")
    return spark.read.schema(schema).parquet(path)


def scan_window(archive: DataFrame, date_col: str, window: TimeWindow) -> DataFrame:
    """Rows of ``window`` read through its day partitions only, the day of ``hi`` included."""
    first, last = window.days()
    return archive.where(day_partition_filter(first, last)).where(in_window(date_col, window))


def partition_files(spark: SparkSession, path: str, partition_filter=None) -> DataFrame:
    """List the data files of a partitioned archive without reading their contents.

    Returns ``path, length, year, month, day``; ``partition_filter`` prunes the listing.
    """
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
            T.StructField("year", T.StringType()),
            T.StructField("month", T.StringType()),
            T.StructField("day", T.StringType()),
        ]
    )
    files = (
        spark.read.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length", "year", "month", "day")
    )
    return files if partition_filter is None else files.where(partition_filter)


def file_stats(df: DataFrame) -> DataFrame:
    """Attach the stored file's path and size to every row (``_metadata``)."""
    return df.withColumns({"_file": F.col("_metadata.file_path"), "_file_size": F.col("_metadata.file_size")})


def landing_scan(spark: SparkSession, path: str, date_col: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a landing folder of Parquet files at any depth (one per load batch).

    Landing files are not partitioned, so the recursive lookup is safe here; a
    missing date column is an error rather than rows that silently never qualify.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    df = reader.schema(schema).parquet(path) if schema is not None else reader.parquet(path)
    if date_col not in df.columns:
        raise ValueError(f"landing data at {path} has no column {date_col}")
    return df
