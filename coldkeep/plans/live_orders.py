"""Changes to the live order tables: purge by a verified manifest, restore from the archive.

Orders and their lines change together, in one commit of :class:`SnapshotTables`.  A run that
stops before the commit has changed nothing; one that stops after it is finished by a rerun.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.functions.columns import nullsafe_equal
from coldkeep.operators.dedup import latest_per_key
from coldkeep.operators.ledger import status_rank
from coldkeep.operators.publish import fresh
from coldkeep.operators.purge import key_batches
from coldkeep.plans.archive import append_ledger, read_ledger
from coldkeep.session import write_and_read
from coldkeep.sources.schemas import LEDGER_COLUMNS, LINE_COLUMNS, ORDER_COLUMNS
from coldkeep.sources.snapshots import SnapshotTables

DELETED, CONFLICT, GONE = "deleted", "conflict", "gone"
RESTORED, LIVE_EXISTS, NO_CUSTOMER, ARCHIVE_DIFFERS = "restored", "live_exists", "no_customer", "archive_differs"


def judge_manifest(manifest: DataFrame, listed_lines: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each listed order with its ``outcome`` and the number of its live ``lines``.

    ``gone``: no longer live.  ``deleted``: it carries the listed version and each of its
    lines equals a listed one.  ``conflict``: anything else.
    """
    live = orders.select("order_id", F.col("updated_at_utc").alias("_live"), F.lit(True).alias("_present"))
    state = manifest.join(live, "order_id", "left").groupBy(*manifest.columns).agg(
        F.bool_or("_present").alias("_present"), F.every(F.col("_live").eqNullSafe(F.col("version"))).alias("_same")
    )
    own = lines.join(manifest, "order_id", "left_semi").select(*LINE_COLUMNS)
    changed = own.join(listed_lines, nullsafe_equal(own, listed_lines, LINE_COLUMNS), "left_anti")
    counts = own.groupBy("order_id").agg(F.count("*").alias("lines"))
    changed = changed.select("order_id").distinct().withColumn("_changed", F.lit(True))
    outcome = F.when(F.col("_present").isNull(), GONE).when(F.col("_same") & F.col("_changed").isNull(), DELETED).otherwise(CONFLICT)
    return state.join(counts, "order_id", "left").join(changed, "order_id", "left").select(
        *manifest.columns, outcome.alias("outcome"), F.coalesce("lines", F.lit(0)).alias("lines")
    )


def apply_manifest(
    source: SnapshotTables, manifest: DataFrame, listed_lines: DataFrame, ledger: str, work: str, as_of: datetime, batch_size: int = 500
) -> DataFrame:
    """Delete the listed orders that are unchanged, with all of their lines; returns counts a batch.

    Batches number the listed keys in ascending order.  An order that changed, or one of whose
    lines changed or was added, stays whole.  The ledger gets a row for each archive batch
    whose counts changed: listed orders that are no longer live, and conflicts.
    """
    spark, version = source.spark, source.version()
    orders, lines = source.read("purchase_orders"), source.read("order_lines")
    judged = judge_manifest(manifest, listed_lines, orders, lines).join(key_batches(manifest, "order_id", batch_size), "order_id")
    judged = write_and_read(judged, fresh(f"{work}/judged"))
    gone = judged.where(F.col("outcome") == DELETED).select("order_id")
    if not gone.isEmpty():
        source.commit({"purchase_orders": orders.join(gone, "order_id", "left_anti"), "order_lines": lines.join(gone, "order_id", "left_anti")}, version)
    _record_purge(judged, read_ledger(spark, ledger), ledger, as_of)

    def orders_in(outcome: str):
        return F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_orders")

    return judged.groupBy("batch_no").agg(
        F.count("*").alias("listed_orders"),
        orders_in(DELETED),
        F.coalesce(F.sum(F.when(F.col("outcome") == DELETED, F.col("lines"))), F.lit(0)).alias("deleted_lines"),
        orders_in(CONFLICT),
        orders_in(GONE),
    )


def _record_purge(judged: DataFrame, known: DataFrame, ledger: str, as_of: datetime) -> None:
    counts = judged.groupBy("archive_batch_id").agg(F.count_if(F.col("outcome") != CONFLICT).alias("_purged"), F.count_if(F.col("outcome") == CONFLICT).alias("_kept"))
    latest = known.withColumn("_rank", status_rank()).groupBy("archive_batch_id").agg(F.max_by(F.struct(*LEDGER_COLUMNS[1:]), F.struct("updated_at", "_rank")).alias("_last"))
    rows = counts.join(latest, "archive_batch_id", "left").select("archive_batch_id", "_last.*", "_purged", "_kept")
    same = F.col("purged_record_count").eqNullSafe(F.col("_purged")) & F.col("purge_conflict_count").eqNullSafe(F.col("_kept"))
    closed = rows.where(~same).withColumns({
        "status": F.when(F.col("_kept") == 0, "COMPLETED").otherwise("PURGE_PARTIAL"), "updated_at": F.lit(as_of),
        "purged_record_count": F.col("_purged"), "purge_conflict_count": F.col("_kept"),
    })
    append_ledger(closed, ledger)


def restore_orders(source: SnapshotTables, archived: DataFrame, archived_lines: DataFrame, customers: DataFrame, work: str) -> DataFrame:
    """Insert archived orders with their lines into the live tables; returns the live orders.

    Of several archived copies the newest counts.  Orders that are live already, or whose
    customer is unknown, are not restored, nor are lines whose id is live or archived with
    differing values.  ``<work>/orders`` and ``<work>/lines`` list every order and line of each
    run with its outcome.  The result has each live order with its number of lines.
    """
    version = source.version()
    orders, lines = source.read("purchase_orders"), source.read("order_lines")
    batch = latest_per_key(archived, ["order_id"], ["updated_at_utc", "archive_batch_id", "amount"])
    live = orders.select("order_id").distinct().withColumn("_live", F.lit(True))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    outcome = F.when(F.col("_live"), LIVE_EXISTS).when(F.col("_known").isNull(), NO_CUSTOMER).otherwise(RESTORED)
    staged = batch.join(live, "order_id", "left").join(known, "customer_id", "left").select(*ORDER_COLUMNS, outcome.alias("outcome"))
    staged = write_and_read(staged, fresh(f"{work}/orders"))
    restored = staged.where(F.col("outcome") == RESTORED)

    wanted = archived_lines.join(restored, "order_id", "left_semi").select("order_item_id").distinct()
    versions = archived_lines.select(*LINE_COLUMNS).join(wanted, "order_item_id", "left_semi").distinct()
    one = versions.groupBy("order_item_id").agg(F.count("*").alias("_versions"), F.min(F.struct(*LINE_COLUMNS[1:])).alias("_line"))
    taken = lines.select("order_item_id").distinct().withColumn("_live", F.lit(True))
    outcome = F.when(F.col("_live"), LIVE_EXISTS).when(F.col("_versions") > 1, ARCHIVE_DIFFERS).otherwise(RESTORED)
    staged_lines = one.join(taken, "order_item_id", "left").select("order_item_id", "_line.*", outcome.alias("outcome"))
    staged_lines = write_and_read(staged_lines, fresh(f"{work}/lines"))
    if not restored.isEmpty():
        new_lines = staged_lines.where(F.col("outcome") == RESTORED)
        source.commit({
            "purchase_orders": orders.unionByName(restored.drop("outcome")), "order_lines": lines.unionByName(new_lines.drop("outcome"))
        }, version)
    counts = source.read("order_lines").groupBy("order_id").agg(F.count("*").alias("line_count"))
    return source.read("purchase_orders").join(counts, "order_id", "left").select(*ORDER_COLUMNS, F.coalesce("line_count", F.lit(0)).alias("line_count"))
