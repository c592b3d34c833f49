"""Mixing sources to target weights by pivotal dependent rounding.

Each document should be taken ``target / source size`` times.  The whole part is certain;
the fraction is settled in duels: two documents exchange words at random until one of them
is taken a whole number of times, and the other goes on.  Large documents duel first, so
what stays open is small and the words taken stay near the target.  Each group of documents leaves one open fraction, and those meet in
further groups up a tree until one a source is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldkeep.llm.common import stored

GROUP_ROWS = 20_000
FAN_IN = 64
NEAR_WHOLE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: float = 3) -> DataFrame:
    """``source``, ``n_rows``, ``source_size``, ``target`` for ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn and share the size of
    all documents.  No target exceeds ``most_copies`` times its source; the excess is shared
    again by weight until none does.  One row a source; only totals reach the caller.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_rows"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weighted), "sources")
    limit = F.col("source_size") * float(most_copies)
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    share = 0.0
    while True:
        full = F.col("weight") * share > limit
        fixed, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        following = (total - (fixed or 0.0)) / open_weight if open_weight else share
        if following <= share:
            break
        share = following
    return sources.select("source", "n_rows", "source_size", F.least(F.col("weight") * share, limit).alias("target"))


def settle(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, last: bool) -> np.ndarray:
    """Pivotal rounding of ``chances`` in their order; all but one end as 0 or 1.

    Two open documents exchange words at random until one of them is whole; the other meets
    the next.  Each keeps its expected value, and the words taken stay the same.  ``last``
    also settles the one left open.
    """
    out, size, draws = chances.tolist(), np.maximum(sizes, 1).tolist(), random.random(len(chances) + 1).tolist()
    left = None
    for b, chance in enumerate(out):
        if not NEAR_WHOLE < chance < 1 - NEAR_WHOLE:
            out[b] = float(round(chance))
        elif left is None:
            left = b
        else:
            a = left
            up = min((1 - out[a]) * size[a], out[b] * size[b])
            down = min(out[a] * size[a], (1 - out[b]) * size[b])
            words = up if draws[b] * (up + down) < down else -down
            for k, change in ((a, words / size[a]), (b, -words / size[b])):
                out[k] += change
                if not NEAR_WHOLE < out[k] < 1 - NEAR_WHOLE:
                    out[k] = float(round(out[k]))
            left = next((k for k in (a, b) if 0 < out[k] < 1), None)
    if last and left is not None:
        out[left] = float(draws[-1] < out[left])
    return np.array(out)


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    ``copies`` says how often the mix takes the document, 0 to ``most_copies`` times.  Sizes
    are word counts; null texts have none.  The draw depends only on the rows and ``seed``,
    so reruns and retried tasks agree.  Documents of a null source form a source of their own;
    repeated rows are drawn one by one; documents without words are taken like any other.
    """
    sizes = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "sizes")
    targets = source_targets(sizes, weights, most_copies)
    most_rows = targets.agg(F.max("n_rows")).first()[0] or 0
    targets = targets.withColumnRenamed("source", "of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("n_rows") / GROUP_ROWS)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", "source_size", "target", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"),
        F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), groups).alias("group"),
    )
    settled, span = None, 1
    while True:
        last = span * GROUP_ROWS >= most_rows
        rows = stored(_settle_groups(rows, seed, last), "mix")
        if last:
            done = rows
        else:
            done = rows.filter("chance in (0.0, 1.0)")
            rows = rows.filter("chance not in (0.0, 1.0)").withColumn("group", F.floor(F.col("group") / FAN_IN))
            span *= FAN_IN
        settled = done if settled is None else settled.unionByName(done)
        if last:
            return settled.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def _settle_groups(rows: DataFrame, seed: int, last: bool) -> DataFrame:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=False, kind="stable", ignore_index=True)
        name = [seed, len(group), int(group["size"].sum()), *(int(v) for v in group["doc_id"].iloc[[0, -1]].fillna(0))]
        random = np.random.default_rng([abs(v) for v in name])
        return group.assign(chance=settle(group["chance"].to_numpy(float), group["size"].to_numpy(), random, last))

    return rows.groupBy("source", "group").applyInPandas(run, rows.schema)


def take_mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """``documents`` with each row repeated as often as the mix takes it; same columns.

    Rows that share a doc_id are repeated as often as the first of them.
    """
    taken = mix(documents, weights, most_copies, seed).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = documents.select(F.struct("*").alias("row")).join(taken, F.col("row.doc_id").eqNullSafe(taken.doc_id))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
