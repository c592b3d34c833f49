"""Keep the current version of every dumped document in a day-partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldkeep.functions.columns import day_parts
from coldkeep.operators import documents
from coldkeep.operators.publish import fresh, merge_publish_latest
from coldkeep.session import path_exists, write_and_read

VERSION_ORDER = ["dumped_at", "created_at", "amount", "doc"]
DUMPS = T.StructType([T.StructField("collection", T.StringType()), T.StructField("dumped_at", T.TimestampType()), T.StructField("documents", T.LongType())])


def publish_dumps(spark: SparkSession, dumps: DataFrame, archive: str) -> DataFrame:
    """Merge document dumps into ``<archive>/documents``; returns the archive.

    A document's day is the UTC date it was closed, else created; its text is stored
    unchanged.  Dumps may come in any order and more than once: the newest version of a
    document stays, and documents missing from later dumps stay too.  Rows without an object
    id or without both dates go to ``<archive>/quarantine`` with a reason.  Dumps are
    recorded in ``<archive>/ledger`` after the write.
    """
    parsed = documents.parse_dumps(dumps)
    rows = documents.normalize(parsed, "doc")
    day = F.coalesce("closed_at", "created_at")
    undated = rows.where(day.isNull()).select("collection", "dumped_at", "doc", F.lit("missing_date").alias("reason"))
    write_and_read(documents.unusable(parsed).unionByName(undated).distinct(), fresh(f"{archive}/quarantine"))
    good = write_and_read(rows.where(day.isNotNull()).withColumns(day_parts(day)), fresh(f"{archive}/staging/parsed"))
    target = f"{archive}/documents"
    merge_publish_latest(spark, good, target, good.schema, ["collection", "doc_id"], VERSION_ORDER, f"{archive}/staging/merge")
    seen = dumps.groupBy("collection", "dumped_at").agg(F.count("*").alias("documents"))
    if path_exists(spark, f"{archive}/ledger"):
        seen = seen.join(spark.read.schema(DUMPS).parquet(f"{archive}/ledger"), ["collection", "dumped_at"], "left_anti")
    seen.write.mode("append").parquet(f"{archive}/ledger")
    return spark.read.schema(good.schema).parquet(target)
