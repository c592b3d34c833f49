"""Retention policies, legal holds, lifecycle, restore staging and masking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from coldkeep.functions.columns import utc
from coldkeep.operators import changes, documents, governance, reports, selection
from coldkeep.operators.dedup import latest_per_key
from coldkeep.plans.document_archive import VERSION_ORDER
from coldkeep.session import run_folder, use_utc, write_and_read
from coldkeep.sources.tables import Tables

AS_OF = "2026-07-01T00:00:00Z"


def effective_policy(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The retention policy in force per entity."""
    use_utc(spark)
    return governance.effective_policy(Tables(spark, folder).retention_policies, utc(as_of))


def active_holds(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Customers under an active legal hold, with the entities covered."""
    use_utc(spark)
    return governance.active_holds(Tables(spark, folder).legal_holds, utc(as_of))


def lifecycle_classify(spark: SparkSession, folder: str, as_of: str = AS_OF, entity: str = "orders") -> DataFrame:
    """Each source order labelled hot, cooling or archived."""
    use_utc(spark)
    t = Tables(spark, folder)
    when = utc(as_of)
    hot_days, grace_days = governance.policy_values(t.retention_policies, entity, when, "hot_retention_days", "grace_period_days")
    cutoff = selection.retention_cutoff(when, hot_days)
    return governance.lifecycle_classify(t.purchase_orders, t.order_archive, cutoff, selection.retention_cutoff(cutoff, grace_days))


def kv_lifecycle_classify(spark: SparkSession, folder: str, as_of: str = AS_OF, entity: str = "kv_orders") -> DataFrame:
    """Each live key-value order labelled hot, cooling or archived."""
    use_utc(spark)
    t = Tables(spark, folder)
    when = utc(as_of)
    hot_days, grace_days = governance.policy_values(t.retention_policies, entity, when, "hot_retention_days", "grace_period_days")
    cutoff = selection.retention_cutoff(when, hot_days)
    publishable, _ = changes.split_lines(t.kv_export_lines)
    return governance.classify_items(
        changes.current_state(t.kv_export_lines), publishable, changes.ITEM_KEY, cutoff, selection.retention_cutoff(cutoff, grace_days)
    )


def policy_change_impact(spark: SparkSession, folder: str, as_of: str = "2025-05-01T00:00:00Z", entity: str = "orders") -> DataFrame:
    """Orders per closing day that the next retention policy withholds or releases."""
    use_utc(spark)
    t = Tables(spark, folder)
    return governance.policy_change_impact(t.retention_policies, reports.hot_cold_union(t.purchase_orders, t.order_archive), entity, utc(as_of))


def archive_backlog(spark: SparkSession, folder: str, cutoff: str = "2026-04-02T00:00:00Z") -> DataFrame:
    """Eligible orders not yet archived, per closing day."""
    use_utc(spark)
    t = Tables(spark, folder)
    return governance.archive_backlog(t.purchase_orders, t.order_archive, utc(cutoff))


def restore_batch(spark: SparkSession, folder: str, year: str = "2025", month: str = "12", day: str = "10") -> DataFrame:
    """Stage one archived day for restore, flagging clashes; never touches the source."""
    use_utc(spark)
    t = Tables(spark, folder)
    rows = t.order_archive.where(reports.day_filter(year, month, day)).drop("year", "month", "day")
    staged = governance.restore_stage(rows, t.purchase_orders, t.shoppers)
    path = f"{run_folder(spark, 'restore_batch')}/staged"
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mask_pii(spark: SparkSession, folder: str, secret: str = "k-2026") -> DataFrame:
    """Customers with masked names and tokenized e-mails."""
    use_utc(spark)
    return governance.mask_pii(Tables(spark, folder).shoppers, secret)


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Source orders breaking the relational contract, written with their reason."""
    use_utc(spark)
    bad = governance.order_rule_violations(Tables(spark, folder).purchase_orders)
    path = f"{run_folder(spark, 'order_quarantine')}/quarantine"
    return write_and_read(bad, path, "reason").select("order_id", "reason")


def retention_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Archiving, purge and expiry dates of every closed order, key-value item and document."""
    use_utc(spark)
    t = Tables(spark, folder)
    orders = reports.hot_cold_union(t.purchase_orders, t.order_archive)
    publishable, _ = changes.split_lines(t.kv_export_lines)
    dated = documents.normalize(documents.parse_dumps(t.doc_dumps), "doc").where("closed_at IS NOT NULL OR created_at IS NOT NULL")
    stored = latest_per_key(dated, ["collection", "doc_id"], VERSION_ORDER)
    records = [
        orders.selectExpr("'orders' AS source_entity", "order_id AS record_id", "created_at_utc AS created_at", "closed_at_utc AS closed_at"),
        changes.current_versions(publishable).selectExpr("'kv_orders' AS source_entity", "order_id AS record_id", "created_at", "closed_at"),
        stored.selectExpr("collection AS source_entity", "doc_id AS record_id", "created_at", "closed_at"),
    ]
    return governance.retention_schedule(reduce(DataFrame.unionByName, records), t.retention_policies)
