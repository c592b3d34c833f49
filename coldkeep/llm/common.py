"""Helpers the text operators share: words, stored tables, runs of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldkeep.session import run_folder

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that this process stored


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; other letters keep their case."""
    return text.lower().split() if text else []


def stored(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: whatever executors are lost later, the rows stay the same.  The
    shuffle files behind the rows go as soon as they are written.  Spark writes and reads up to
    some thousand rows of a file at once, so rows of several MB need few ``rows_a_file`` (0: any).
    """
    spark, path = df.sparkSession, f"{run_folder(df.sparkSession, name)}/rows"
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_a_file).parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        spark, folder = table.sparkSession, _folders.pop(table)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def texts_of(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def numbers(column: pa.Array) -> np.ndarray:
    """A column without nulls as numpy values."""
    return column.to_numpy(zero_copy_only=False)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that rows with an equal key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = numbers(batch.column(key))
        cuts = np.flatnonzero(keys[1:] != keys[:-1])
        if held and numbers(held[-1].column(key))[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1] + 1)])
            held = [batch.slice(cuts[-1] + 1)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.append(starts[1:], len(keys))
