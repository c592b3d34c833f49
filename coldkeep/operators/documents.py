"""Flatten document dumps, keep the latest version, and expose field drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.operators.dedup import latest_per_key
from coldkeep.sources.documents import extended_date, extended_decimal, get, is_object, json_type, variant_of

NORMALIZED_COLUMNS = [
    "collection",
    "dumped_at",
    "doc_id",
    "customer_id",
    "status",
    "channel",
    "created_at",
    "closed_at",
    "amount",
    "schema_version",
    "line_count",
    "line_units",
    "has_attachment",
]


def schema_version(v) -> F.Column:
    return F.coalesce(get(v, "$['schemaVersion']['$numberInt']", "int"), F.lit(1))


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Dumps with the parsed variant ``_v`` and a flag for a usable document."""
    v = variant_of("doc")
    parsed = dumps.withColumn("_v", v)
    usable = is_object(F.col("_v")) & get(F.col("_v"), "$['_id']['$oid']").isNotNull()
    return parsed.withColumn("_usable", usable)


def normalize(parsed: DataFrame, *keep: str) -> DataFrame:
    """Typed columns of every usable document (schema versions 1 and 2 alike), and those to ``keep``."""
    v = F.col("_v")
    lines = get(v, "$['lines']", "array<variant>")
    units = F.aggregate(
        F.transform(lines, lambda x: F.coalesce(F.try_variant_get(x, "$['qty']['$numberInt']", "bigint"), F.lit(0))),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return parsed.where("_usable").select(
        "collection",
        "dumped_at",
        get(v, "$['_id']['$oid']").alias("doc_id"),
        get(v, "$['customerId']").alias("customer_id"),
        get(v, "$['status']").alias("status"),
        get(v, "$['channel']").alias("channel"),
        extended_date(v, "createdAt").alias("created_at"),
        extended_date(v, "closedAt").alias("closed_at"),
        F.coalesce(extended_decimal(v, "total"), extended_decimal(v, "amount")).alias("amount"),
        schema_version(v).alias("schema_version"),
        F.coalesce(F.size(lines), F.lit(0)).cast("int").alias("line_count"),
        F.coalesce(units, F.lit(0)).cast("bigint").alias("line_units"),
        get(v, "$['attachment']['$binary']", "variant").isNotNull().alias("has_attachment"),
        *keep,
    )


def unusable(parsed: DataFrame) -> DataFrame:
    """Dump rows that do not parse as a document with an object id."""
    reason = F.when(~is_object(F.col("_v")), "malformed_json").otherwise("missing_id")
    return parsed.where(~F.col("_usable")).select("collection", "dumped_at", "doc", reason.alias("reason"))


def current_documents(normalized: DataFrame) -> DataFrame:
    """The latest known version of each document across all dumps."""
    return latest_per_key(normalized, ["collection", "doc_id"], ["dumped_at", "created_at", "amount"])


def field_drift(parsed: DataFrame) -> DataFrame:
    """Top-level fields by JSON type per collection and schema version."""
    docs = parsed.where(is_object(F.col("_v")))
    fields = docs.select(
        "collection",
        schema_version(F.col("_v")).alias("schema_version"),
        F.explode(get(F.col("_v"), "$", "map<string,variant>")).alias("field", "value"),
    )
    return fields.groupBy("collection", "schema_version", "field", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("documents")
    )
