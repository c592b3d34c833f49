"""Pipelines that publish to the archive, run over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from coldkeep.functions.columns import utc
from coldkeep.functions.windows import TimeWindow
from coldkeep.operators import ledger, selection
from coldkeep.plans import archive, maintenance, roundtrip
from coldkeep.session import run_folder, use_utc, write_and_read
from coldkeep.sources.schemas import ORDER_COLUMNS
from coldkeep.sources.tables import Tables

SUMMARY = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(38, 2)),
        T.StructField("min_amount", T.DecimalType(18, 2)),
        T.StructField("max_amount", T.DecimalType(18, 2)),
    ]
)


def archive_month_roundtrip(
    spark: SparkSession, folder: str, cutoff: str = "2026-04-02T00:00:00Z", year: str = "2026", month: str = "03"
) -> DataFrame:
    """Archive closed orders up to a cutoff, read a month back, verify, summarize."""
    use_utc(spark)
    target = f"{run_folder(spark, 'archive_month_roundtrip')}/orders"
    return roundtrip.archive_month_roundtrip(spark, Tables(spark, folder).purchase_orders, utc(cutoff), year, month, target)


def bootstrap_archive(spark: SparkSession, folder: str, cutoff: str = "2025-12-03T13:27:11Z", as_of: str = "2025-12-03T14:00:00Z") -> DataFrame:
    """One-time copy of orders and lines closed by the cutoff, recorded as one batch."""
    use_utc(spark)
    t = Tables(spark, folder)
    run = run_folder(spark, "bootstrap_archive")
    paths = archive.ArchivePaths(f"{run}/orders", f"{run}/order_lines", f"{run}/raw", f"{run}/ledger", f"{run}/staging")
    parents = archive.bootstrap(spark, t.purchase_orders, t.order_lines, utc(cutoff), paths, "orders-db", "orders", utc(as_of))
    return parents.select(*ORDER_COLUMNS, "year", "month", "day")


def batch_manifest(
    spark: SparkSession,
    folder: str,
    lo: str = "2026-04-01T00:00:00Z",
    hi: str = "2026-04-09T00:00:00Z",
    source_system: str = "orders-db",
    entity: str = "orders",
    as_of: str = "2026-07-08T00:00:00Z",
) -> DataFrame:
    """Plan a new orders batch: its ledger row is appended, its counts and ranges are returned."""
    use_utc(spark)
    window = TimeWindow.of(lo, hi)
    batch = selection.window_filter(Tables(spark, folder).purchase_orders, "closed_at_utc", window)
    record = ledger.batch_record(batch, "order_id", "amount", "closed_at_utc", source_system, entity, window.lo, window.hi)
    run = run_folder(spark, "batch_manifest")
    record = write_and_read(record, f"{run}/record")
    archive.append_ledger(ledger.ledger_row(record, "PLANNED", utc(as_of)), f"{run}/ledger")
    return record


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily aggregates of archived orders by status and currency."""
    use_utc(spark)
    path = f"{run_folder(spark, 'summary_table')}/summary"
    maintenance.refresh_summary(spark, Tables(spark, folder).order_archive, path)
    return spark.read.schema(SUMMARY).parquet(path).select(*[f.name for f in SUMMARY.fields])


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and bytes per day partition of both archive tables."""
    use_utc(spark)
    t = Tables(spark, folder)
    return maintenance.inventory({"order_archive": t.order_archive, "order_line_archive": t.order_line_archive})


# An analyst's monthly question over both archives: orders, lines and revenue by
# closing month and currency, with replayed copies counted once.  Named parameters bind the year range.
MONTHLY_REVENUE_SQL = """
SELECT o.year, o.month, o.currency,
       count(DISTINCT o.order_id) AS orders,
       count(l.order_item_id) AS lines,
       sum(l.quantity * l.unit_price) AS line_revenue
FROM (SELECT DISTINCT order_id, year, month, day, currency FROM order_archive) o
LEFT JOIN (SELECT DISTINCT order_item_id, order_id, quantity, unit_price, year, month, day FROM order_line_archive) l
  ON l.order_id = o.order_id AND l.year = o.year AND l.month = o.month AND l.day = o.day
WHERE o.year BETWEEN :first_year AND :last_year
GROUP BY o.year, o.month, o.currency
"""


def adhoc_archive_sql(
    spark: SparkSession, folder: str, sql: str = MONTHLY_REVENUE_SQL, args: dict | None = None
) -> DataFrame:
    """Run analyst SQL over the archive tables and store the result."""
    use_utc(spark)
    t = Tables(spark, folder)
    t.order_archive.createOrReplaceTempView("order_archive")
    t.order_line_archive.createOrReplaceTempView("order_line_archive")
    path = f"{run_folder(spark, 'adhoc_archive_sql')}/result"
    try:
        return maintenance.run_sql(spark, sql, path, args if args is not None else {"first_year": "2023", "last_year": "2026"})
    finally:
        spark.catalog.dropTempView("order_archive")
        spark.catalog.dropTempView("order_line_archive")
