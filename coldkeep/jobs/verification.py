"""Verification gates between the source and the archive.

Archive rows of a window are selected by their closing time, not by the partition they
sit in, so a row filed under a wrong day still counts; the pushed-down time filter
lets the Parquet reader skip row groups of other days by their statistics.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.functions.columns import utc
from coldkeep.functions.windows import TimeWindow
from coldkeep.operators import checksum_tree, selection, verify
from coldkeep.session import run_folder, use_utc
from coldkeep.sources.schemas import LINE_COLUMNS, ORDER_COLUMNS
from coldkeep.sources.tables import Tables

WINDOW = ("2026-03-03T00:00:00Z", "2026-04-01T00:00:00Z")
BOOTSTRAP_CUTOFF = "2025-12-03T13:27:11Z"


def _window_parents(t: Tables, lo: str, hi: str):
    return selection.window_filter(t.purchase_orders, "closed_at_utc", TimeWindow.of(lo, hi))


def missing_archive_keys(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1]) -> DataFrame:
    """Source orders of a window with no copy anywhere in the archive."""
    use_utc(spark)
    t = Tables(spark, folder)
    return verify.missing_keys(_window_parents(t, lo, hi), t.order_archive, "order_id")


def missing_key_sample(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1], n: int = 10) -> DataFrame:
    """The first missing keys of a window, for the failure message."""
    return missing_archive_keys(spark, folder, lo, hi).orderBy("order_id").limit(n)


def verify_cutoff(spark: SparkSession, folder: str, cutoff: str = BOOTSTRAP_CUTOFF) -> DataFrame:
    """Bootstrap gate: may the cutoff purge start?"""
    use_utc(spark)
    t = Tables(spark, folder)
    return verify.verify_cutoff(t.purchase_orders, t.order_archive, "order_id", "amount", "closed_at_utc", utc(cutoff))


def verify_window(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1]) -> DataFrame:
    """One daily window's checks, each with a pass flag."""
    use_utc(spark)
    t = Tables(spark, folder)
    window = TimeWindow.of(lo, hi)
    source = _window_parents(t, lo, hi)
    archive = selection.window_filter(t.order_archive, "closed_at_utc", window)
    return verify.verify_window(source, t.order_lines, archive, t.order_line_archive, "order_id", "amount", "order_id")


def row_hash_mismatch(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1]) -> DataFrame:
    """Strict gate: window orders whose archived copy is missing or differs."""
    use_utc(spark)
    t = Tables(spark, folder)
    return verify.row_mismatches(_window_parents(t, lo, hi), t.order_archive, "order_id", ORDER_COLUMNS)


def child_row_diff(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1]) -> DataFrame:
    """Order lines of a window's orders with no identical archived line."""
    use_utc(spark)
    t = Tables(spark, folder)
    diff = verify.child_row_diff(t.order_lines, _window_parents(t, lo, hi), t.order_line_archive, "order_id", "order_id", LINE_COLUMNS)
    return diff.select("order_item_id", "order_id")


def validation_gate(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1]) -> DataFrame:
    """Source and archive totals by status, currency and closing day, flagged."""
    use_utc(spark)
    t = Tables(spark, folder)
    window = TimeWindow.of(lo, hi)
    archive = selection.window_filter(t.order_archive, "closed_at_utc", window)
    return verify.validation_gate(_window_parents(t, lo, hi), archive, "status", "currency", "closed_at_utc", "amount")


def child_coverage(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1]) -> DataFrame:
    """Per closing day, source child lines against archived child lines."""
    use_utc(spark)
    t = Tables(spark, folder)
    window = TimeWindow.of(lo, hi)
    archive_parents = selection.window_filter(t.order_archive, "closed_at_utc", window)
    return verify.child_coverage(
        _window_parents(t, lo, hi), t.order_lines, archive_parents, t.order_line_archive, "order_id", "order_id", "closed_at_utc"
    )


def window_checksum_gate(spark: SparkSession, folder: str, lo: str = WINDOW[0], hi: str = WINDOW[1]) -> DataFrame:
    """Per closing day of a window, source and archive row checksums, flagged."""
    use_utc(spark)
    t = Tables(spark, folder)
    window = TimeWindow.of(lo, hi)
    archive = selection.window_filter(t.order_archive, "closed_at_utc", window)
    return verify.checksum_gate(_window_parents(t, lo, hi), archive, "order_id", ORDER_COLUMNS, "closed_at_utc")


def archive_diff_days(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a rewrite of the order archive added, removed or changed, per day partition."""
    use_utc(spark)
    t = Tables(spark, folder)
    return verify.snapshot_diff(t.order_archive, t.order_archive_rewrite, "order_id")


def archive_checksum_tree(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Where the archive and its rewritten copy differ, from the whole down to single orders.

    Day checksums are kept under ``store``; a second run with the same one only computes those
    of changed files.
    """
    use_utc(spark)
    t, store, sides = Tables(spark, folder), store or run_folder(spark, "archive_checksum_tree"), []
    for name in ("order_archive", "order_archive_rewrite"):
        copy = getattr(t, name)
        files = sorted(copy.select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size").distinct().collect())
        mark = sha256(repr(files).encode()).hexdigest()
        marks = copy.select(*checksum_tree.DAY).distinct().withColumn("mark", F.lit(mark))
        sides.append((copy, checksum_tree.stored_day_sums(spark, copy, marks, f"{store}/{name}")))
    (before, before_days), (after, after_days) = sides
    return checksum_tree.differing_nodes(before, after, before_days, after_days)
