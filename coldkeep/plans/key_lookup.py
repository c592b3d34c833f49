"""Find archived orders and their lines by order id alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.operators.key_index import KeyIndex
from coldkeep.operators.publish import days_filter
from coldkeep.operators.reports import latest_archive_copy
from coldkeep.plans.archive import ArchivePaths
from coldkeep.sources.schemas import ORDER_ARCHIVE, ORDER_LINE_ARCHIVE

SHOWN = ["customer_id", "status", "amount", "currency", "closed_at_utc", "updated_at_utc"]
LINE = ["order_item_id", "sku", "quantity", "unit_price"]


def archive_indexes(spark: SparkSession, paths: ArchivePaths) -> tuple[KeyIndex, KeyIndex]:
    """The indexes of the order and line archives by order id, kept beside them."""
    return (
        KeyIndex(spark, f"{paths.parents}-keys", paths.parents, ORDER_ARCHIVE, ("order_id",)),
        KeyIndex(spark, f"{paths.children}-keys", paths.children, ORDER_LINE_ARCHIVE, ("order_id",)),
    )


def find_archived(spark: SparkSession, manifest: DataFrame, paths: ArchivePaths) -> DataFrame:
    """The archived copy and lines of each order of ``manifest(order_id, version)``.

    ``found`` tells whether the order is archived, ``unchanged`` whether some copy has the
    manifest's version.  Only the days that the indexes name are read.  Lines are found
    without their order, too.
    """
    wanted, found = manifest.select("order_id", "version"), []
    for index in archive_indexes(spark, paths):
        index.refresh()
        stored = spark.read.schema(index.schema).parquet(index.target).where(days_filter(index.days_of(wanted)))
        found.append(stored.join(wanted.select("order_id").distinct(), "order_id", "left_semi"))
    orders, lines = found
    latest = latest_archive_copy(orders).select("order_id", *SHOWN, F.lit(True).alias("found"))
    versions = orders.select("order_id", F.col("updated_at_utc").alias("version"), F.lit(True).alias("unchanged")).distinct()
    listed = lines.groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(*LINE))).alias("lines"))
    joined = wanted.join(latest, "order_id", "left").join(versions, ["order_id", "version"], "left").join(listed, "order_id", "left")
    none = F.array().cast(listed.schema["lines"].dataType)
    flags = [F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("found", "unchanged")]
    return joined.select("order_id", *flags, *SHOWN, F.coalesce("lines", none).alias("lines"))
