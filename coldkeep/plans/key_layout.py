"""A copy of the archive laid out by key, for reports that need every order's latest version.

The day-partitioned archive suits windows.  Reports over whole histories group and join by
order id, which shuffles the archive each time.  The keyed copy is a bucketed table: rows
with an equal key share a file, so the archive side of such joins and groups stays in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def store_by_key(rows: DataFrame, path: str, key: str = "order_id", buckets: int = 64, table: str | None = None) -> str:
    """Add ``rows`` to the keyed copy under ``path`` and return its table's name.

    The rows are shuffled once, here, to one file a bucket.  Later batches go to the same
    ``table`` with the same number of buckets.  A bucket should hold a few hundred megabytes.
    """
    table = table or f"by_key_{uuid.uuid4().hex[:12]}"
    laid_out = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    laid_out.format("parquet").option("path", path).mode("append").saveAsTable(table)
    return table
