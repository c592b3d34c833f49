"""Keep one row per key by a total order, with map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(kind: T.DataType) -> bool:
    if isinstance(kind, (T.MapType, T.VariantType)):
        return False
    if isinstance(kind, T.StructType):
        return all(_orderable(f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return _orderable(kind.elementType)
    return True


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order``, then by every other column.

    ``order`` lists columns compared descending, nulls lowest.  Remaining orderable
    columns break ties, so only exact copies tie and the choice is deterministic.  A
    grouped ``max_by`` aggregates partially before the shuffle, so a key repeated many
    times (a replayed load) is collapsed on the map side instead of in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    named = {c for c in order if isinstance(c, str)}
    kinds = {f.name: f.dataType for f in df.schema.fields}
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ties = [F.col(c) for c in payload if c not in named and _orderable(kinds[c])]
    ranking = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols + ties)])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), ranking).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)
