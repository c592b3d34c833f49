"""Retention policies, legal holds, lifecycle states, expiry, restore and masking."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldkeep.functions.columns import canonical, collected, money_sum, utc_date
from coldkeep.operators.dedup import latest_per_key
from coldkeep.operators.verify import restrict_to_keys


def effective_policy(policies: DataFrame, as_of: datetime) -> DataFrame:
    """The policy version in force per entity: greatest ``effective_from <= as_of``."""
    live = policies.where(F.col("effective_from") <= F.lit(as_of))
    return latest_per_key(live, ["source_entity"], ["effective_from"])


def policy_periods(policies: DataFrame) -> DataFrame:
    """Policy versions with the half-open time each is in force, ``in_force_from`` to ``in_force_to``.

    An entity's first version also covers all time before it.  Joining records on the entity
    and this time finds the policy of each in one pass.  Few rows: one a version.
    """
    versions = latest_per_key(policies, ["source_entity", "effective_from"], [])
    order = Window.partitionBy("source_entity").orderBy("effective_from")
    first = F.row_number().over(order) == 1
    return versions.withColumns(
        {
            "in_force_from": F.when(first, F.lit("0001-01-01T00:00:00Z").cast("timestamp")).otherwise(F.col("effective_from")),
            "in_force_to": F.coalesce(F.lead("effective_from").over(order), F.lit("9999-12-31T23:59:59.999999Z").cast("timestamp")),
        }
    )


def retention_schedule(records: DataFrame, policies: DataFrame) -> DataFrame:
    """When each closed record of any entity is due for archiving, purge and expiry.

    ``records`` has ``source_entity``, ``record_id``, ``created_at`` and ``closed_at``.  Each goes by
    the policy in force when it closed; without one the dates are null.
    """
    same = F.col("r.source_entity") == F.col("p.source_entity")
    in_force = same & (F.col("closed_at") >= F.col("in_force_from")) & (F.col("closed_at") < F.col("in_force_to"))
    closed = records.where(F.col("closed_at").isNotNull()).alias("r")
    archive_due = F.col("closed_at") + F.make_dt_interval(days=F.col("hot_retention_days"))
    return closed.join(policy_periods(policies).alias("p"), in_force, "left").select(
        "r.source_entity",
        "record_id",
        "created_at",
        "closed_at",
        F.col("effective_from").alias("policy_from"),
        archive_due.alias("archive_due_at"),
        (archive_due + F.make_dt_interval(days=F.col("grace_period_days"))).alias("purge_due_at"),
        (F.col("closed_at") + F.make_ym_interval(years=F.col("archive_retention_years"))).alias("expires_at"),
    )


def policy_values(policies: DataFrame, entity: str, as_of: datetime, *fields: str) -> tuple:
    """Scalar settings of one entity's policy in force (a single small row)."""
    row = effective_policy(policies, as_of).where(F.col("source_entity") == entity).select(*fields).first()
    if row is None:
        raise ValueError(f"no retention policy in force for {entity} at {as_of.isoformat()}")
    return tuple(row)


def active(placed: str, released: str, as_of: datetime) -> Column:
    """A hold row active at ``as_of``: placed on or before, not yet released."""
    t = F.lit(as_of)
    return (F.col(placed) <= t) & (F.col(released).isNull() | (F.col(released) > t))


def active_holds(holds: DataFrame, as_of: datetime) -> DataFrame:
    """Customers under at least one hold active at ``as_of``, with the entities covered."""
    live = holds.where(active("placed_at", "released_at", as_of)).withColumn("customer_id", canonical("customer_id"))
    return live.groupBy("customer_id").agg(
        F.bool_or(F.col("source_entity").isNull()).alias("all_entities"),
        F.array_sort(F.collect_set("source_entity")).alias("entities"),
        F.count_distinct("hold_id").alias("hold_count"),
        F.min("placed_at").alias("earliest_placed_at"),
    )


def held_customers(holds: DataFrame, entity: str, as_of: datetime) -> DataFrame:
    """Distinct canonical customer ids with a hold active at ``as_of`` covering ``entity``."""
    covers = F.col("source_entity").isNull() | (F.col("source_entity") == entity)
    return holds.where(active("placed_at", "released_at", as_of) & covers).select(canonical("customer_id").alias("_held")).distinct()


def hold_blocked_rows(holds: DataFrame, orders: DataFrame, entity: str, as_of: datetime, cutoff: datetime) -> DataFrame:
    """Per active hold, the eligible orders of its customer kept from the purge.

    Orders are aggregated per canonical customer before the join, so a customer with a
    large share of orders costs one pre-aggregated row per map task.
    """
    covers = F.col("source_entity").isNull() | (F.col("source_entity") == entity)
    h = holds.where(active("placed_at", "released_at", as_of) & covers).select("hold_id", canonical("customer_id").alias("customer_id")).distinct()
    eligible = orders.where(F.col("closed_at_utc").isNotNull() & (F.col("closed_at_utc") <= F.lit(cutoff)))
    per_customer = eligible.groupBy(canonical("customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("blocked_orders"), money_sum("amount").alias("blocked_amount")
    )
    out = h.join(per_customer, "customer_id", "left")
    return out.select(
        "hold_id",
        "customer_id",
        F.coalesce(F.col("blocked_orders"), F.lit(0)).cast("bigint").alias("blocked_orders"),
        F.coalesce(F.col("blocked_amount"), F.lit(0)).cast("decimal(38,2)").alias("blocked_amount"),
    )


def lifecycle_classify(orders: DataFrame, archive: DataFrame, cutoff: datetime, grace_start: datetime) -> DataFrame:
    """Label each order ``hot``, ``cooling`` or ``archived``.

    ``cutoff`` is ``as_of`` minus the hot retention; ``grace_start`` is the cutoff
    minus the grace period.  Terminal orders past the cutoff are cooling until they are
    archived and their grace period has passed.
    """
    terminal = canonical("status").isin("CLOSED", "CANCELLED") & F.col("closed_at_utc").isNotNull()
    archived = restrict_to_keys(archive.select("order_id"), orders, "order_id").distinct().withColumn("_arc", F.lit(True))
    o = orders.select("order_id", "status", "closed_at_utc").join(archived, "order_id", "left")
    closed = F.col("closed_at_utc")
    state = (
        F.when(~terminal | (closed > F.lit(cutoff)), "hot")
        .when(F.col("_arc").isNull() | (closed > F.lit(grace_start)), "cooling")
        .otherwise("archived")
    )
    return o.select("order_id", state.alias("state"))


def classify_items(items: DataFrame, archive: DataFrame, key: list[str], cutoff: datetime, grace_start: datetime) -> DataFrame:
    """Label key-value orders ``hot``, ``cooling`` or ``archived``, as :func:`lifecycle_classify`
    does for relational ones; an item's key may span several columns."""
    archived = archive.select(*key).distinct().withColumn("_arc", F.lit(True))
    closed = F.col("closed_at")
    terminal = F.coalesce(canonical("status").isin("CLOSED", "CANCELLED") & closed.isNotNull(), F.lit(False))
    state = (
        F.when(~terminal | (closed > F.lit(cutoff)), "hot")
        .when(F.col("_arc").isNull() | (closed > F.lit(grace_start)), "cooling")
        .otherwise("archived")
    )
    return items.select(*key, "status", "closed_at").join(archived, key, "left").select(*key, state.alias("state"))


def policy_change_impact(policies: DataFrame, orders: DataFrame, entity: str, as_of: datetime) -> DataFrame:
    """Orders that the next scheduled retention policy withholds from archiving or releases to it.

    The policy in force at ``as_of`` and its successor are compared at the moment the successor
    takes effect, per UTC closing day.  Without both there are no rows.  The two cutoffs bound
    the closing times concerned, so the source scan reads only those.
    """
    mine, start = policies.where(F.col("source_entity") == entity), F.col("effective_from")
    days = F.col("hot_retention_days")
    now, following = start <= F.lit(as_of), start > F.lit(as_of)
    old, new, at = mine.agg(F.max_by(days, F.when(now, start)), F.min_by(days, F.when(following, start)), F.min(F.when(following, start))).first()
    closed = F.col("closed_at_utc")
    if at is None or old is None or new is None:
        concerned = F.lit(False)
    else:
        first, last = (collected(at) - timedelta(days=n) for n in (max(old, new), min(old, new)))
        concerned = (closed > F.lit(first)) & (closed <= F.lit(last))
    change = F.lit("withheld" if (new or 0) > (old or 0) else "released")
    return orders.where(concerned).groupBy(utc_date(closed).alias("closed_date"), change.alias("change")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("amount")
    )


def archive_backlog(orders: DataFrame, archive: DataFrame, cutoff: datetime) -> DataFrame:
    """Eligible orders with no archive copy, late arrivals included, per closing day."""
    eligible = orders.where(F.col("closed_at_utc").isNotNull() & (F.col("closed_at_utc") <= F.lit(cutoff)))
    backlog = eligible.join(archive.select("order_id"), "order_id", "left_anti")
    return backlog.groupBy(utc_date("closed_at_utc").alias("closed_date")).agg(
        F.count(F.lit(1)).alias("backlog_rows"),
        money_sum("amount").alias("backlog_amount"),
        F.min("closed_at_utc").alias("oldest_closed_at"),
    )


def expired_rows(archive: DataFrame, holds: DataFrame, entity: str, as_of: datetime, limit: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the archive into expired rows (the audit) and survivors.

    Rows closed before ``limit`` (``as_of`` minus the archive retention) expire unless
    their customer is under a hold active at ``as_of`` covering ``entity``. 
    """
    held = held_customers(holds, entity, as_of).withColumn("_hold", F.lit(True))
    flagged = archive.withColumn("_cust", canonical("customer_id")).join(held, F.col("_cust") == F.col("_held"), "left")
    expired = (F.col("closed_at_utc") < F.lit(limit)) & F.col("_hold").isNull()
    cols = archive.columns
    return flagged.where(expired).select(*cols), flagged.where(~expired | expired.isNull()).select(*cols)


def restore_stage(day_rows: DataFrame, live: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct archived rows of a day with a ``conflict`` flag; nothing is written back."""
    rows = day_rows.distinct()
    live_keys = live.select("order_id").distinct().withColumn("_live", F.lit(True))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    out = rows.join(live_keys, "order_id", "left").join(known, "customer_id", "left")
    conflict = F.when(F.col("_live"), "live_exists").when(F.col("_known").isNull(), "no_customer").otherwise("ok")
    return out.select(*rows.columns, conflict.alias("conflict"))


def mask_name(name: str | Column) -> Column:
    """Trimmed name keeping its first character and white space, the rest as ``*``."""
    t = F.trim(F.col(name) if isinstance(name, str) else name)
    return F.concat(F.substring(t, 1, 1), F.regexp_replace(F.substring(t, 2, 1 << 30), r"\S", "*"))


def email_token(email: str | Column, secret: str) -> Column:
    """Keyed SHA-256 of the trimmed, lower-cased e-mail, as lower-case hex."""
    e = F.lower(F.trim(F.col(email) if isinstance(email, str) else email))
    return F.sha2(F.concat(F.lit(secret), e), 256)


def mask_pii(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with masked names and tokenized e-mails; clear values are dropped."""
    return customers.select(
        "customer_id",
        mask_name("full_name").alias("full_name_masked"),
        email_token("email", secret).alias("email_token"),
        "country",
        "created_at_utc",
    )


ORDER_STATUSES = ["OPEN", "CLOSED", "CANCELLED"]


def order_rule_violations(orders: DataFrame) -> DataFrame:
    """Orders breaking the relational contract, each with the first rule broken."""
    s = canonical("status")
    closed, created = F.col("closed_at_utc"), F.col("created_at_utc")
    reason = (
        F.when(~s.isin(ORDER_STATUSES) | s.isNull(), "unknown_status")
        .when(F.col("status") != s, "noncanonical_status")
        .when(s.isin("CLOSED", "CANCELLED") & closed.isNull(), "terminal_without_close")
        .when((s == "OPEN") & closed.isNotNull(), "open_with_close")
        .when(closed < created, "close_before_create")
        .when(F.col("amount") < 0, "negative_amount")
    )
    return orders.withColumn("reason", reason).where(F.col("reason").isNotNull())


def guarded_manifest(
    orders: DataFrame,
    archive: DataFrame,
    ledger: DataFrame,
    holds: DataFrame,
    entity: str,
    as_of: datetime,
    cutoff: datetime,
    published_before: datetime,
) -> DataFrame:
    """Per eligible order: ``hold``, ``not_archived``, ``conflict``, ``grace`` or ``delete``.

    ``version`` is the source ``updated_at_utc``; a delete later applies only while the
    source still carries that version.
    """
    eligible = orders.where(F.col("closed_at_utc").isNotNull() & (F.col("closed_at_utc") <= F.lit(cutoff))).select(
        "order_id", "customer_id", "amount", "updated_at_utc"
    )
    held = held_customers(holds, entity, as_of).withColumn("_hold", F.lit(True))
    first_pub = ledger.where(F.col("status") == "PUBLISHED").groupBy("archive_batch_id").agg(F.min("updated_at").alias("_pub"))
    copies = (
        restrict_to_keys(archive.select("order_id", "amount", "updated_at_utc", "archive_batch_id"), eligible, "order_id")
        .select("order_id", F.col("amount").alias("_a_amount"), F.col("updated_at_utc").alias("_a_upd"), "archive_batch_id")
        .join(first_pub, "archive_batch_id", "left")
    )
    joined = eligible.join(copies, "order_id", "left")
    equal = F.col("amount").eqNullSafe(F.col("_a_amount")) & F.col("updated_at_utc").eqNullSafe(F.col("_a_upd"))
    per_order = joined.groupBy("order_id", "customer_id", "updated_at_utc").agg(
        F.count("_a_upd").alias("_copies"),
        F.max(F.coalesce(equal, F.lit(False))).alias("_equal"),
        F.max(F.coalesce(equal & (F.col("_pub") <= F.lit(published_before)), F.lit(False))).alias("_aged"),
    )
    flagged = per_order.join(held, canonical("customer_id") == F.col("_held"), "left")
    action = (
        F.when(F.col("_hold"), "hold")
        .when(F.col("_copies") == 0, "not_archived")
        .when(~F.col("_equal"), "conflict")
        .when(~F.col("_aged"), "grace")
        .otherwise("delete")
    )
    return flagged.select("order_id", F.col("updated_at_utc").alias("version"), action.alias("action"))
