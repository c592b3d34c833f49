"""Purge manifests: which source rows may go, in which batches, and applying them.

Spark decides every key's fate with joins; key sets never reach the driver.  A
manifest is stored before anything is deleted, and deletion reads the stored manifest,
not a fresh scan of the window, so rows changed after verification survive.
"""

from __future__ import annotations

from datetime import datetime
from itertools import islice
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldkeep.functions.windows import on_or_before
from coldkeep.operators.verify import restrict_to_keys

REMOVE, SKIP, DELETE, CONFLICT = "remove", "skip", "delete", "conflict"


def archived_flag(keys: DataFrame, archive: DataFrame, key: str, flag: str = "_archived") -> DataFrame:
    """``keys`` with a boolean telling whether the archive holds the key.

    The archive is restricted to the candidate keys first (a semi join the optimizer
    can broadcast when the candidates are few), then deduplicated.
    """
    present = restrict_to_keys(archive.select(key), keys, key).distinct().withColumn(flag, F.lit(True))
    return keys.join(present, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def purge_candidates(source: DataFrame, archive: DataFrame, key: str, date_col: str, cutoff: datetime) -> DataFrame:
    """Eligible source rows split into ``remove`` (archived) and ``skip`` (not archived)."""
    eligible = source.where(on_or_before(date_col, cutoff)).select(key)
    flagged = archived_flag(eligible, archive, key)
    return flagged.select(key, F.when(F.col("_archived"), REMOVE).otherwise(SKIP).alias("action"))


def cascade_children(children: DataFrame, removable: DataFrame, fk: str, child_key: str) -> DataFrame:
    """Each child row with fate ``remove`` when its parent goes, else ``keep``."""
    gone = removable.select(F.col(removable.columns[0]).alias(fk)).distinct().withColumn("_gone", F.lit(True))
    return children.select(child_key, fk).join(gone, fk, "left").select(
        child_key, fk, F.when(F.col("_gone"), "remove").otherwise("keep").alias("fate")
    )


def number_in_order(keys: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """0-based position of every key in ascending order, with no single-task window.

    Keys are range-partitioned and sorted within partitions; each row's position is its
    partition's offset (from per-partition counts, one row per partition) plus its
    index inside the partition.  The numbered keys are checkpointed so that the range
    bounds and indexes are fixed once.
    """
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from coldkeep.session import work_root

    work_root(spark)
    ranged = keys.select(key).repartitionByRange(n, key).sortWithinPartitions(key)
    local = ranged.select(key, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")).checkpoint()
    counts = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return local.join(F.broadcast(offsets), "_p").select(key, (F.col("_off") + index).alias("position"))


def next_page(keys: DataFrame, key: str, last: str | None, size: int = 500) -> DataFrame:
    """One keyset page: the ``size`` smallest keys after ``last`` (all keys when None)."""
    rest = keys if last is None else keys.where(F.col(key) > F.lit(last))
    return rest.select(key).orderBy(key).limit(size)


def key_batches(keys: DataFrame, key: str, size: int = 500) -> DataFrame:
    """Ascending delete batches: the key at position i gets ``batch_no = i // size``."""
    numbered = number_in_order(keys, key)
    return numbered.select(key, F.floor(F.col("position") / size).cast("bigint").alias("batch_no"))


def cutoff_manifest(
    parents: DataFrame,
    children: DataFrame,
    parent_archive: DataFrame,
    child_archive: DataFrame,
    pk: str,
    fk: str,
    child_key: str,
    date_col: str,
    cutoff: datetime,
    parent_table: str,
    child_table: str,
) -> DataFrame:
    """Delete manifest of a cutoff purge: ``table_name, row_key, <pk>, action``.

    A child is ``delete`` when archived and its parent is archived; a parent is
    ``delete`` when archived and none of its children is skipped.  Children of
    eligible parents are always archived first, so none is deleted unarchived.
    """
    eligible = archived_flag(parents.where(on_or_before(date_col, cutoff)).select(pk), parent_archive, pk, "_p_arc")
    kids = children.select(child_key, F.col(fk).alias(pk)).join(eligible, pk, "inner")
    kids = archived_flag(kids, child_archive.select(child_key), child_key, "_c_arc")
    kids = kids.withColumn("action", F.when(F.col("_c_arc") & F.col("_p_arc"), DELETE).otherwise(SKIP))
    skipped = kids.where(F.col("action") == SKIP).select(pk).distinct().withColumn("_kid_skip", F.lit(True))
    par = eligible.join(skipped, pk, "left").withColumn(
        "action", F.when(F.col("_p_arc") & F.col("_kid_skip").isNull(), DELETE).otherwise(SKIP)
    )
    return manifest_rows(par, kids, pk, child_key, parent_table, child_table)


def window_manifest(
    parents: DataFrame,
    children: DataFrame,
    parent_archive: DataFrame,
    child_archive: DataFrame,
    pk: str,
    fk: str,
    child_key: str,
    child_columns: list[str],
    compare: list[str],
    parent_table: str,
    child_table: str,
) -> DataFrame:
    """Verified delete manifest of one window's parents (already filtered) and children.

    A child is ``delete`` when an identical row is archived; a parent is ``conflict``
    when archived but no copy equals it in ``compare``; ``skip`` when not archived or a
    child is skipped; else ``delete``.  Children of a parent that is not deleted skip.
    """
    keys = parents.select(pk, *compare)
    versions = parents.select(pk, F.col(compare[-1]).alias("version"))
    copies = restrict_to_keys(parent_archive.select(pk, *compare), keys, pk).select(pk, *[F.col(c).alias(f"_a_{c}") for c in compare]).distinct()
    same = None
    for c in compare:
        term = F.col(c).eqNullSafe(F.col(f"_a_{c}"))
        same = term if same is None else same & term
    per_parent = (
        keys.join(copies, pk, "left")
        .groupBy(pk)
        .agg(F.count(F.col(f"_a_{compare[0]}")).alias("_copies"), F.max(F.coalesce(same, F.lit(False))).alias("_equal"))
    )
    kids = children.select(*child_columns).join(parents.select(F.col(pk).alias(fk)), fk, "left_semi")
    archived_rows = restrict_to_keys(child_archive.select(*child_columns), kids, fk).distinct().withColumn("_c_arc", F.lit(True))
    kids = kids.join(archived_rows, child_columns, "left").withColumn("_kid_ok", F.coalesce(F.col("_c_arc"), F.lit(False)))
    if fk != pk:
        kids = kids.withColumnRenamed(fk, pk)
    skipped = kids.where(~F.col("_kid_ok")).select(pk).distinct().withColumn("_kid_skip", F.lit(True))
    par = per_parent.join(skipped, pk, "left").withColumn(
        "action",
        F.when((F.col("_copies") > 0) & ~F.col("_equal"), CONFLICT)
        .when((F.col("_copies") == 0) | F.col("_kid_skip").isNotNull(), SKIP)
        .otherwise(DELETE),
    )
    kids = kids.join(par.select(pk, F.col("action").alias("_parent_action")), pk, "inner").withColumn(
        "action", F.when(F.col("_kid_ok") & (F.col("_parent_action") == DELETE), DELETE).otherwise(SKIP)
    )
    rows = manifest_rows(par, kids, pk, child_key, parent_table, child_table)
    return rows.join(versions, pk, "left").withColumn(
        "version", F.when(F.col("table_name") == parent_table, F.col("version"))
    ).select("table_name", "row_key", pk, "action", "version")


def manifest_rows(parents: DataFrame, children: DataFrame, pk: str, child_key: str, parent_table: str, child_table: str) -> DataFrame:
    p = parents.select(F.lit(parent_table).alias("table_name"), F.col(pk).alias("row_key"), pk, "action")
    c = children.select(F.lit(child_table).alias("table_name"), F.col(child_key).cast("string").alias("row_key"), pk, "action")
    return p.unionByName(c)


def manifest_counts(manifest: DataFrame, parent_table: str, child_table: str) -> DataFrame:
    """Deleted parents, deleted children and skipped parents of a manifest, in one pass."""
    is_parent = F.col("table_name") == parent_table
    is_child = F.col("table_name") == child_table
    return manifest.agg(
        F.count_if(is_parent & (F.col("action") == DELETE)).alias("deleted_rows"),
        F.count_if(is_child & (F.col("action") == DELETE)).alias("deleted_child_rows"),
        F.count_if(is_parent & (F.col("action") != DELETE)).alias("skipped_rows"),
    )


def remaining_rows(parents: DataFrame, children: DataFrame, pk: str, fk: str, date_col: str, cutoff: datetime, parent_table: str, child_table: str) -> DataFrame:
    """Rows per source table, and how many still sit inside the cutoff."""
    inside = on_or_before(date_col, cutoff)
    p = parents.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(inside).alias("remaining_in_cutoff"))
    inside_keys = parents.where(inside).select(F.col(pk).alias(fk)).withColumn("_in", F.lit(True))
    c = children.select(fk).join(inside_keys, fk, "left").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("_in").isNotNull()).alias("remaining_in_cutoff")
    )
    return p.select(F.lit(parent_table).alias("table_name"), "*").unionByName(c.select(F.lit(child_table).alias("table_name"), "*"))


def remove_deleted(source: DataFrame, manifest: DataFrame, table_name: str, key: str, key_type: str = "string") -> DataFrame:
    """The rows of a file-based source that survive its manifest's deletes."""
    gone = manifest.where((F.col("table_name") == table_name) & (F.col("action") == DELETE)).select(
        F.col("row_key").cast(key_type).alias(key)
    )
    return source.join(gone, key, "left_anti")


def apply_order_deletes(
    orders: DataFrame,
    connect: Callable[[], object],
    guard: str,
    batch_size: int = 500,
) -> tuple[int, int]:
    """Delete orders together with their lines, one transaction per key batch.

    ``orders`` holds the order's key, the value for ``guard`` and ``lines`` (ids of the
    lines that may go).  ``guard`` is a condition with one placeholder that an order must
    still meet, such as an unchanged version.  An order that no longer meets it, or that
    has lines outside ``lines``, stays with all of its lines.  Keys are walked in ascending
    order; a retried batch finds nothing left to delete.  Returns deleted orders and lines.
    """
    key = orders.columns[0]
    n = max(1, int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = orders.repartitionByRange(n, key).sortWithinPartitions(key)
    context = orders.sparkSession.sparkContext
    order_total, line_total = context.accumulator(0), context.accumulator(0)

    def run(partition):
        conn = None
        while batch := list(islice(partition, batch_size)):
            conn = conn or connect()
            gone, lines = _delete_batch(conn, batch, guard)
            order_total.add(gone)
            line_total.add(lines)
        if conn is not None:
            conn.close()

    ordered.foreachPartition(run)
    return order_total.value, line_total.value


def _delete_batch(conn, batch: list, guard: str) -> tuple[int, int]:
    """One transaction; begins again if an order changes between the check and the delete."""
    while True:
        cur = conn.cursor()
        still = " OR ".join([f"(order_id = ? AND {guard})"] * len(batch))
        cur.execute(f"SELECT order_id FROM purchase_orders WHERE {still}", [v for row in batch for v in row[:2]])
        open_orders = {r[0] for r in cur.fetchall()}
        listed = {line for row in batch for line in row[2] or ()}
        lines = _in_chunks(cur, "SELECT order_id, order_item_id FROM order_lines WHERE order_id IN ({})", sorted(open_orders))
        open_orders -= {order for order, line in lines if line not in listed}
        rows = [row for row in batch if row[0] in open_orders]
        gone_lines = _in_chunks(cur, "DELETE FROM order_lines WHERE order_item_id IN ({})", [line for order, line in lines if order in open_orders])
        gone = 0
        if rows:
            still = " OR ".join([f"(order_id = ? AND {guard})"] * len(rows))
            cur.execute(f"DELETE FROM purchase_orders WHERE {still}", [v for row in rows for v in row[:2]])
            gone = cur.rowcount
        if gone == len(rows):
            conn.commit()
            return gone, gone_lines
        conn.rollback()


def _in_chunks(cur, sql: str, values: list, size: int = 1_000):
    """Run ``sql`` with its IN list filled; the rows found, or the number deleted."""
    rows, deleted = [], 0
    for at in range(0, len(values), size):
        part = values[at : at + size]
        cur.execute(sql.format(", ".join("?" * len(part))), part)
        if sql.startswith("SELECT"):
            rows += cur.fetchall()
        else:
            deleted += cur.rowcount
    return rows if sql.startswith("SELECT") else deleted
