"""Every version an exported item has had, and the items as they were at any past time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldkeep.operators.changes import CONTRACT_COLUMNS, change_history
from coldkeep.sources.exports import ITEM_KEY, decoded_columns


def item_versions(lines: DataFrame) -> DataFrame:
    """One row per version of each item, from snapshot and change exports.

    Records of an item are ordered by export end, change time, file and line.  A record starts
    a version unless it repeats the one before it; a delete only ends a version.  ``valid_to``
    is null for the version in force.  Times are kept as recorded, even out of order.  Lines
    landed twice count once.
    """
    history = change_history(lines).where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
    records = history.select(
        "export_to", "change_time", "file_key", "line_no",
        F.coalesce("change_time", "export_to").alias("valid_from"),
        (F.col("operation") == "delete").alias("deleted"),
        *[c.alias(n) for n, c in decoded_columns(F.col("_image")).items()],
    )
    order = Window.partitionBy(*ITEM_KEY).orderBy("export_to", F.col("change_time").asc_nulls_first(), "file_key", "line_no")
    state = F.struct("deleted", *CONTRACT_COLUMNS)
    records = records.withColumn("starts", ~F.col("deleted") & ~F.lag(state).over(order).eqNullSafe(state))
    turns = records.where(F.col("starts") | F.col("deleted")).withColumns(
        {
            "valid_to": F.lead("valid_from").over(order),
            "version_no": F.count_if("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
        }
    )
    others = [c for c in CONTRACT_COLUMNS if c not in ITEM_KEY]
    return turns.where("starts").select(*ITEM_KEY, "version_no", "valid_from", "valid_to", *others)


def items_at(versions: DataFrame, at: datetime) -> DataFrame:
    """The items as they were at ``at``; of versions whose times overlap, the last one."""
    valid = versions.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
    whole = F.struct("version_no", *[c for c in versions.columns if c not in (*ITEM_KEY, "version_no")])
    return valid.groupBy(*ITEM_KEY).agg(F.max(whole).alias("last")).select(*ITEM_KEY, "last.*")
