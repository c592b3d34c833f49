"""Put single-row aggregates side by side without joining them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(**frames: DataFrame) -> DataFrame:
    """Combine one-row aggregate frames into a single row of all their columns.

    Each frame is packed into a struct column, the packed rows are unioned, and one
    global ``first(ignorenulls)`` per struct collects them.  Only the handful of
    aggregate rows travel; no join or cross product is planned.
    """
    names = list(frames)
    types = {n: F.struct(*[F.col(c) for c in f.columns]) for n, f in frames.items()}
    parts = []
    for name, frame in frames.items():
        packed = frame.select(types[name].alias(name))
        for other in names:
            if other != name:
                schema = frames[other].select(types[other].alias(other)).schema[other].dataType
                packed = packed.withColumn(other, F.lit(None).cast(schema))
        parts.append(packed.select(*names))
    unioned = reduce(DataFrame.unionByName, parts)
    row = unioned.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return row.select(*[F.col(f"{n}.{c}").alias(c) for n, f in frames.items() for c in f.columns])
