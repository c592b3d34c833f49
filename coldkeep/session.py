"""Session helpers: UTC time zone and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every business date is a UTC date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged, written and checkpointed data.

    It is the cluster's ``spark.checkpoint.dir``, read from the session so that every
    executor sees the same storage.  On a local master with no setting, a folder under
    the system temporary directory is used and registered as the checkpoint folder;
    on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        root = tempfile.mkdtemp(prefix="coldkeep-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    root = work_root(spark)
    return f"{root}/coldkeep-runs/{job}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``df`` and read it back with its own schema: no rows give an empty result,
    and text in partition folders stays text."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the path's file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
