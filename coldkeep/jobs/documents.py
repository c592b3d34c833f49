"""Jobs over document-store dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldkeep.operators import conform, documents
from coldkeep.plans import document_archive as document_plan
from coldkeep.session import run_folder, use_utc, write_and_read
from coldkeep.sources.tables import Tables


def document_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten dumps into typed columns; documents that do not parse are quarantined."""
    use_utc(spark)
    parsed = documents.parse_dumps(Tables(spark, folder).doc_dumps)
    run = run_folder(spark, "document_normalize")
    documents.unusable(parsed).write.mode("overwrite").parquet(f"{run}/quarantine")
    return write_and_read(documents.normalize(parsed), f"{run}/documents", "collection").select(*documents.NORMALIZED_COLUMNS)


def document_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known version of each document."""
    use_utc(spark)
    parsed = documents.parse_dumps(Tables(spark, folder).doc_dumps)
    return documents.current_documents(documents.normalize(parsed)).select(
        "collection", "doc_id", *[c for c in documents.NORMALIZED_COLUMNS if c not in ("collection", "doc_id")]
    )


def document_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current version of every dumped document by closing day."""
    use_utc(spark)
    archive = document_plan.publish_dumps(spark, Tables(spark, folder).doc_dumps, run_folder(spark, "document_archive"))
    first = ["collection", "doc_id"]
    rest = [c for c in documents.NORMALIZED_COLUMNS if c not in first]
    return archive.select(*first, *rest, "doc", "year", "month", "day")


def document_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level document fields counted by JSON type per collection and version."""
    use_utc(spark)
    return documents.field_drift(documents.parse_dumps(Tables(spark, folder).doc_dumps))


def document_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of all schema versions as one typed table; misfits are stored in quarantine."""
    use_utc(spark)
    good, bad = conform.conform_documents(Tables(spark, folder).doc_dumps)
    run = run_folder(spark, "document_conform")
    write_and_read(bad, f"{run}/quarantine")
    return write_and_read(good, f"{run}/documents").drop("other_fields")
