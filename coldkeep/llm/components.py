"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.llm.common import stored


def spanning_links(links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those links that first join two groups; they connect all that the links connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in links:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            kept.append((a, b))
    return kept


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its smallest neighbour, then its smaller ones.  Both need one aggregation and one join
    on the node, so a node with very many links is summed before the shuffle and split by
    adaptive execution in the join.  Rounds grow with the logarithm of the longest chain.
    Links with a null end are ignored; no links give no rows.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = stored(ordered.distinct(), "links"), None
    while (state := _digest(current)) != before:
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        current = stored(smaller.distinct(), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
