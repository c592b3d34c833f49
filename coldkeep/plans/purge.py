"""Apply stored purge manifests to a database, only after verification passes.

The manifest is written first and read back; deletion works from the stored copy, each
order together with its lines, in ascending key batches with one transaction each.  The
database is reached through a caller's DB-API connection factory, opened inside each
task; Spark itself never deletes from the source.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.functions.columns import utc_format
from coldkeep.operators import purge, verify
from coldkeep.operators.publish import write_once


TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class VerificationFailed(RuntimeError):
    """The gate did not pass; nothing was deleted."""


@dataclass(frozen=True)
class PurgeResult:
    deleted_rows: int
    deleted_child_rows: int
    skipped_rows: int
    dry_run: bool


def store_manifest(spark: SparkSession, manifest: DataFrame, path: str) -> DataFrame:
    """Write the manifest once; a retry reuses the stored copy instead of recomputing it."""
    return spark.read.schema(manifest.schema).parquet(write_once(spark, path, manifest.write.parquet))


def planned_deletes(stored: DataFrame, guard: Column) -> DataFrame:
    """Per order to delete: its key, the guard's value and the ids of its listed lines."""
    deletes = stored.where(F.col("action") == purge.DELETE)
    lines = deletes.where(F.col("table_name") == "order_lines").groupBy("order_id").agg(F.collect_list(F.col("row_key").cast("bigint")).alias("lines"))
    orders = deletes.where(F.col("table_name") == "purchase_orders").select(F.col("row_key").alias("order_id"), guard.alias("guard"))
    return orders.join(lines, "order_id", "left").select("order_id", "guard", "lines")


def apply_cutoff_purge(
    spark: SparkSession,
    source: DataFrame,
    archive: DataFrame,
    manifest: DataFrame,
    manifest_path: str,
    cutoff: datetime,
    connect: Callable[[], object] | None,
    dry_run: bool = True,
    batch_size: int = 500,
) -> PurgeResult:
    """Store the cutoff manifest, verify, then delete children and parents by batch.

    A dry run (the default) or a failed verification deletes nothing.  Each parent
    delete rechecks the parent's date against the cutoff in the same statement.
    """
    stored = store_manifest(spark, manifest, manifest_path)
    counts = purge.manifest_counts(stored, "purchase_orders", "order_lines").first()
    if dry_run or connect is None:
        return PurgeResult(counts.deleted_rows, counts.deleted_child_rows, counts.skipped_rows, True)
    gate = verify.verify_cutoff(source, archive, "order_id", "amount", "closed_at_utc", cutoff).first()
    if not gate.ok:
        raise VerificationFailed(f"cutoff verification failed: missing_keys={gate.missing_keys}")
    orders = planned_deletes(stored, utc_format(F.lit(cutoff), TIME))
    pars, kids = purge.apply_order_deletes(orders, connect, "closed_at_utc <= ?", batch_size)
    return PurgeResult(pars, kids, counts.skipped_rows, False)


def apply_window_purge(
    spark: SparkSession,
    gate: DataFrame,
    manifest: DataFrame,
    manifest_path: str,
    connect: Callable[[], object],
    batch_size: int = 500,
) -> PurgeResult:
    """Delete a verified window manifest: only after every gate check passed, children
    first, each parent only while it still carries the verified version."""
    stored = store_manifest(spark, manifest, manifest_path)
    failed = gate.where(~F.col("passed")).select("check").collect()
    if failed:
        raise VerificationFailed(f"window verification failed: {[r.check for r in failed]}")
    pars, kids = purge.apply_order_deletes(planned_deletes(stored, utc_format("version", TIME)), connect, "updated_at_utc = ?", batch_size)
    skipped = stored.where((F.col("table_name") == "purchase_orders") & (F.col("action") != purge.DELETE)).count()
    return PurgeResult(pars, kids, skipped, False)


def apply_guarded_purge(
    spark: SparkSession,
    manifest: DataFrame,
    archived_lines: DataFrame,
    manifest_path: str,
    connect: Callable[[], object],
    batch_size: int = 500,
) -> PurgeResult:
    """Delete the ``delete`` orders of a guarded manifest with their archived lines.

    An order goes only while the source still carries the manifest's version and all of
    its lines are archived; orders that stay are counted as skipped."""
    stored = store_manifest(spark, manifest, manifest_path)
    lines = archived_lines.groupBy("order_id").agg(F.collect_set("order_item_id").alias("lines"))
    rows = stored.where(F.col("action") == purge.DELETE).select("order_id", utc_format("version", TIME).alias("guard"))
    planned = rows.count()
    deleted, kids = purge.apply_order_deletes(rows.join(lines, "order_id", "left").select("order_id", "guard", "lines"), connect, "updated_at_utc = ?", batch_size)
    return PurgeResult(deleted, kids, planned - deleted, False)


def purge_ledger_row(spark: SparkSession, batch: DataFrame, result: PurgeResult, planned: int, updated_at: datetime) -> DataFrame:
    """The ledger row closing a purge: COMPLETED when every planned row went, else
    PURGE_PARTIAL, with the purged and conflict (kept because changed) counts.

    ``batch`` is the batch's latest ledger row; the new row repeats its identity and
    window so the watermark and continuity reports read it like any other state.
    """
    status = "COMPLETED" if result.deleted_rows == planned else "PURGE_PARTIAL"
    return batch.select(
        "archive_batch_id",
        "source_system",
        "source_entity",
        "low_watermark",
        "high_watermark",
        "source_record_count",
        "archive_record_count",
        "control_totals",
        F.lit(status).alias("status"),
        "legal_hold",
        F.lit(updated_at).alias("updated_at"),
        F.lit(result.deleted_rows).cast("bigint").alias("purged_record_count"),
        F.lit(planned - result.deleted_rows).cast("bigint").alias("purge_conflict_count"),
    )
