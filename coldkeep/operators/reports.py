"""Reports over the archive and the live source."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.functions.columns import MONEY, canonical, money_sum, utc_format
from coldkeep.operators.dedup import latest_per_key

# Order in which archived copies of one key compete: newest source version first,
# then the latest batch, then the larger amount.
ARCHIVE_VERSION_ORDER = ["updated_at_utc", "archive_batch_id", "amount"]


def day_filter(year: str, month: str, day: str):
    """Equality predicate on one day partition; prunes folders on a partitioned archive."""
    return (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)


def status_summary(archive: DataFrame, status: str = "status", amount: str = "amount") -> DataFrame:
    """Rows and exact amount by canonical status, rows as stored."""
    return archive.groupBy(canonical(status).alias("status")).agg(
        F.count(F.lit(1)).alias("total_orders"), money_sum(amount).alias("total_amount")
    )


def status_counts(orders: DataFrame, status: str = "status") -> DataFrame:
    """Total, closed, cancelled, open and other orders in one pass."""
    s = canonical(status)
    closed, cancelled, opened = s == "CLOSED", s == "CANCELLED", s == "OPEN"
    return orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(closed).alias("closed"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(opened).alias("open"),
        F.count_if(~(closed | cancelled | opened) | s.isNull()).alias("other"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count per named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def preview(archive: DataFrame, order: list[str], n: int) -> DataFrame:
    """A repeatable first page: ``order`` then every other column breaks ties."""
    rest = [c for c in archive.columns if c not in order]
    return archive.orderBy(*order, *rest).limit(n)


def latest_archive_copy(archive: DataFrame, key: str = "order_id") -> DataFrame:
    """One archived row per key by source version, not by load time."""
    return latest_per_key(archive, [key], ARCHIVE_VERSION_ORDER)


def hot_cold_union(live: DataFrame, archive: DataFrame, key: str = "order_id") -> DataFrame:
    """All orders over the live source and the archive; the live row wins.

    Archived keys still live are dropped with an anti join before the dedup, so the
    dedup only runs on archive-only keys.
    """
    cols = live.columns
    hot = live.withColumn("origin", F.lit("hot"))
    cold_only = archive.join(live.select(key), key, "left_anti")
    cold = latest_archive_copy(cold_only.select(*cols, "archive_batch_id"), key).select(*cols).withColumn("origin", F.lit("cold"))
    return hot.unionByName(cold)


def customer_lifetime_totals(orders: DataFrame) -> DataFrame:
    """Per customer and currency: order counts, closed amount and first/last dates."""
    closed = canonical("status") == "CLOSED"
    return orders.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(closed).alias("closed_orders"),
        money_sum(F.when(closed, F.col("amount"))).alias("closed_amount"),
        F.min("created_at_utc").alias("first_order_at"),
        F.max("closed_at_utc").alias("last_closed_at"),
    )


def daily_summary(archive: DataFrame) -> DataFrame:
    """Daily aggregates by canonical status and currency over one row per key."""
    latest = latest_archive_copy(archive)
    return latest.groupBy("year", "month", "day", canonical("status").alias("status"), "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("amount").alias("amount_sum"),
        F.min("amount").cast(MONEY).alias("min_amount"),
        F.max("amount").cast(MONEY).alias("max_amount"),
    )


def sku_monthly_history(archived_lines: DataFrame, live_lines: DataFrame, live_orders: DataFrame) -> DataFrame:
    """Monthly units, revenue and orders per SKU over archived and live lines.

    Archived lines count once per ``order_item_id``, dated by their partition.  Live
    lines count when not archived and their order has closed, dated by its UTC month.
    A hot SKU is aggregated partially on every map task before the shuffle.
    """
    cols = ["order_item_id", "order_id", "sku", "quantity", "unit_price"]
    first_copy = archived_lines.groupBy("order_item_id").agg(
        F.min(F.struct("year", "month", "day", "order_id", "sku", "quantity", "unit_price")).alias("_c")
    )
    archived = first_copy.select(
        "order_item_id", "_c.order_id", "_c.sku", "_c.quantity", "_c.unit_price", F.concat_ws("-", "_c.year", "_c.month").alias("month")
    )
    closed_orders = live_orders.where(F.col("closed_at_utc").isNotNull()).select(
        "order_id", utc_format("closed_at_utc", "yyyy-MM").alias("month")
    )
    live = (
        live_lines.select(*cols)
        .join(archived_lines.select("order_item_id"), "order_item_id", "left_anti")
        .join(closed_orders, "order_id", "inner")
    )
    lines = archived.unionByName(live.select(*archived.columns))
    return lines.groupBy("sku", "month").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def amount_percentiles(archive: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per closing month (rows as stored).

    ``percentile_approx`` keeps a bounded sketch per month, so a heavy month costs no
    more memory than a light one; the rank error is at most ``1/accuracy`` of the rows.
    """
    month = utc_format("closed_at_utc", "yyyy-MM")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = archive.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(
        "month",
        "rows",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
        F.col("_q")[2].cast(MONEY).alias("p99"),
    )


def approx_customer_reach(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per closing month."""
    month = utc_format("closed_at_utc", "yyyy-MM")
    return archive.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def canonical_envelope(
    archive: DataFrame,
    source_system: str,
    source_type: str,
    source_entity: str,
    ingested_at: datetime,
    schema_version: int = 1,
    operation: str = "snapshot",
) -> DataFrame:
    """Add the ten provenance columns of the canonical record contract."""
    return archive.select(
        "order_id",
        F.lit(source_system).alias("source_system"),
        F.lit(source_type).alias("source_type"),
        F.lit(source_entity).alias("source_entity"),
        F.struct("order_id").alias("source_key"),
        F.col("closed_at_utc").alias("event_time_utc"),
        F.col("updated_at_utc").alias("source_updated_at_utc"),
        F.lit(operation).alias("operation"),
        "archive_batch_id",
        F.lit(schema_version).cast("int").alias("schema_version"),
        F.lit(ingested_at).alias("ingested_at_utc"),
    )
