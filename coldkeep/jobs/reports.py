"""Reports over the archive and the live source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.functions.columns import utc
from coldkeep.functions.windows import TimeWindow, month_partition_filter
from coldkeep.operators import reports, verify
from coldkeep.plans import day_sketches
from coldkeep.plans.key_layout import store_by_key
from coldkeep.session import run_folder, use_utc
from coldkeep.sources.archive import scan_window
from coldkeep.sources.tables import Tables

PREVIEW_ORDER = ["order_id", "archive_batch_id", "updated_at_utc", "amount"]


def daily_status_summary(spark: SparkSession, folder: str, year: str = "2026", month: str = "03", day: str = "15") -> DataFrame:
    """Saved report: orders and amount by status for one archived day, largest first."""
    use_utc(spark)
    day_rows = Tables(spark, folder).order_archive.where(reports.day_filter(year, month, day))
    return reports.status_summary(day_rows).orderBy(F.desc("total_orders"), "status")


def monthly_status_summary(spark: SparkSession, folder: str, year: str = "2026", month: str = "03") -> DataFrame:
    """Orders and amount by status for one archived month."""
    use_utc(spark)
    rows = Tables(spark, folder).order_archive.where((F.col("year") == year) & (F.col("month") == month))
    return reports.status_summary(rows)


def partition_preview(spark: SparkSession, folder: str, year: str = "2026", month: str = "03", day: str = "15", n: int = 20) -> DataFrame:
    """A repeatable first page of one archived day."""
    use_utc(spark)
    day_rows = Tables(spark, folder).order_archive.where(reports.day_filter(year, month, day))
    return reports.preview(day_rows, PREVIEW_ORDER, n)


def history_lookup(
    spark: SparkSession,
    folder: str,
    customer_id: str = "CUST-0000000000",
    first: tuple[str, str] = ("2025", "01"),
    last: tuple[str, str] = ("2025", "06"),
) -> DataFrame:
    """One customer's archived orders over a range of month partitions."""
    use_utc(spark)
    arc = Tables(spark, folder).order_archive
    rows = arc.where(month_partition_filter(first, last)).where(F.col("customer_id") == customer_id)
    return rows.select("order_id", "status", "amount", "closed_at_utc", "year", "month", "day")


def canonical_envelope(spark: SparkSession, folder: str, year: str = "2026", month: str = "03", day: str = "15") -> DataFrame:
    """Archived orders of one day with the ten provenance columns."""
    use_utc(spark)
    rows = Tables(spark, folder).order_archive.where(reports.day_filter(year, month, day))
    return reports.canonical_envelope(rows, "orders-db", "relational", "orders", utc("2026-07-01T00:00:00Z"))


def archive_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """One archived row per order by source version, not load time."""
    use_utc(spark)
    return reports.latest_archive_copy(Tables(spark, folder).order_archive)


def duplicate_archive_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Archived orders stored more than once, a sign of a replayed load."""
    use_utc(spark)
    return verify.duplicate_keys(Tables(spark, folder).order_archive, "order_id", "archive_batch_id")


def partition_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Archived orders stored under the wrong day partition."""
    use_utc(spark)
    rows = verify.partition_date_mismatch(Tables(spark, folder).order_archive, "closed_at_utc")
    return rows.select("order_id", "archive_batch_id", "year", "month", "day", "expected_date")


def orphan_archived_children(spark: SparkSession, folder: str) -> DataFrame:
    """Archived order lines without an archived parent in the same day partition."""
    use_utc(spark)
    t = Tables(spark, folder)
    return verify.orphan_children(t.order_line_archive, t.order_archive, "order_id", "order_id", "order_item_id")


def amount_percentiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 amount per archived month."""
    use_utc(spark)
    return reports.amount_percentiles(Tables(spark, folder).order_archive)


def approx_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers with archived orders per closing month."""
    use_utc(spark)
    return reports.approx_customer_reach(Tables(spark, folder).order_archive)


def rolling_archive_stats(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Approximate customers and order value percentiles over the 90 days up to each archived day."""
    use_utc(spark)
    path = f"{run_folder(spark, 'rolling_archive_stats')}/sketches"
    day_sketches.refresh_sketches(spark, Tables(spark, folder).order_archive, path)
    return day_sketches.rolling_stats(day_sketches.newest_sketches(spark, path), days)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row counts of the source and archive tables."""
    use_utc(spark)
    t = Tables(spark, folder)
    names = ["shoppers", "purchase_orders", "order_lines", "order_archive", "order_line_archive"]
    return reports.table_counts({n: getattr(t, n) for n in names})


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total, closed, cancelled, open and other source orders in one pass."""
    use_utc(spark)
    return reports.status_counts(Tables(spark, folder).purchase_orders)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row, key and amount totals of the source and archive order tables."""
    use_utc(spark)
    t = Tables(spark, folder)
    parts = []
    for name, df in (("purchase_orders", t.purchase_orders), ("order_archive", t.order_archive)):
        tot = verify.control_totals(df, "order_id", "amount", "closed_at_utc")
        parts.append(tot.select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def hot_cold_union(spark: SparkSession, folder: str) -> DataFrame:
    """All orders over the live source and the archive; the live row wins."""
    use_utc(spark)
    t = Tables(spark, folder)
    return reports.hot_cold_union(t.purchase_orders, t.order_archive)


def keyed_hot_cold_union(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """All orders over the live source and the archive, from a copy of the archive laid out by order id."""
    use_utc(spark)
    t = Tables(spark, folder)
    table = store_by_key(t.order_archive, f"{run_folder(spark, 'keyed_archive')}/orders", buckets=buckets)
    return reports.hot_cold_union(t.purchase_orders, spark.table(table))


def customer_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime order counts and closed amount per customer and currency."""
    use_utc(spark)
    t = Tables(spark, folder)
    return reports.customer_lifetime_totals(reports.hot_cold_union(t.purchase_orders, t.order_archive))


def sku_monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units, revenue and orders per SKU over archived and live lines."""
    use_utc(spark)
    t = Tables(spark, folder)
    return reports.sku_monthly_history(t.order_line_archive, t.order_lines, t.purchase_orders)


def archive_window_scan(
    spark: SparkSession, folder: str, lo: str = "2026-03-03T00:00:00Z", hi: str = "2026-04-01T00:00:00Z"
) -> DataFrame:
    """Archived orders of a window, read through its day partitions only."""
    use_utc(spark)
    return scan_window(Tables(spark, folder).order_archive, "closed_at_utc", TimeWindow.of(lo, hi))
