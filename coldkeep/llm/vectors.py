"""Near-duplicate embeddings, found by sorting vectors along random projections.

In each pass every vector gets a string of random hashes (on which side of 62 random planes
it lies); vectors are sorted by it and compared with their neighbours in the order.  Pairs
from all passes are united to groups, and passes go on until several in a row join no two
groups, so larger or denser tables get more of them.  Inside a group every pair is then compared, so a
group larger than the neighbour window still gets all of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.llm.common import numbers, run_bounds, stored, whole_runs
from coldkeep.llm.components import connected_components, spanning_links

PLANES = 62
BLOCK_ROWS = 2_048
QUIET_PASSES = 4  # so many passes in a row must join no groups before the search ends


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    flat = numbers(column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten())
    rows = flat.astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _codes(rows: np.ndarray, number: int, seed: int) -> np.ndarray:
    planes = np.random.default_rng([seed, number, rows.shape[1]]).standard_normal((rows.shape[1], PLANES))
    return (rows @ planes > 0) @ (1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64))


def _neighbour_links(batches: Iterator[pa.RecordBatch], min_cosine: float, window: int) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted pass with the ``window`` rows before it."""
    key, ids, rows = None, np.zeros(0, np.int64), None
    for batch in batches:
        marks = numbers(batch.column("pass")).astype(np.int64) << 32 | numbers(batch.column("dimensions"))
        for start, end in zip(*run_bounds(marks)):
            part = batch.slice(start, end - start)
            fresh, names = unit_rows(part.column("embedding")), numbers(part.column("first_id"))
            if key == marks[start]:
                fresh, names = np.concatenate([rows[-window:], fresh]), np.concatenate([ids[-window:], names])
            links = []
            for step in range(1, min(window, len(fresh) - 1) + 1):
                at = np.flatnonzero(np.einsum("ij,ij->i", fresh[step:], fresh[:-step]) >= min_cosine)
                links.extend(zip(names[at + step].tolist(), names[at].tolist()))
            key, ids, rows = marks[start], names, fresh
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*spanning_links(links))], ["a", "b"])


def _count_links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of each row inside its pair of blocks, weighed by the partner's copies."""
    for run in whole_runs(batches, "pair"):
        for start, end in zip(*run_bounds(numbers(run.column("pair")))):
            part = run.slice(start, end - start)
            rows, copies, ids, side = unit_rows(part.column("embedding")), *(numbers(part.column(c)) for c in ("copies", "first_id", "side"))
            near = rows @ rows.T >= min_cosine
            if side.any():
                near &= side[:, None] != side[None, :]
            np.fill_diagonal(near, False)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies)], ["first_id", "links"])


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, passes: int = 16, window: int = 64, seed: int = 0) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked at a cosine of ``min_cosine`` or more; ``component_id`` is the
    smallest vec_id reachable and ``kept`` marks that row.  Equal vectors are merged first and
    counted as links.  Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, nor do vectors of different lengths or rows without a vec_id.
    Repeated rows are copies like any other.

    ``passes`` are made at least, and more until ``QUIET_PASSES`` in a row join no two groups.
    A link is missed only if none of them brings any chain between its two groups into a window.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    given = given.withColumn("sound", F.coalesce(F.col("vec_id").isNotNull() & sound, F.lit(False)))
    distinct = stored(given.filter("sound").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")

    sized = distinct.select("first_id", F.size("embedding").alias("dimensions"), "embedding")

    def links_of(numbers_of: range) -> DataFrame:
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in zip(*run_bounds(numbers(batch.column("dimensions")))):
                    part = batch.slice(start, end - start)
                    rows = unit_rows(part.column("embedding"))
                    for number in numbers_of:
                        marks = [pa.array(np.full(len(rows), number, np.int32)), pa.array(_codes(rows, number, seed))]
                        yield pa.RecordBatch.from_arrays([*marks, *part.columns], ["pass", "code", *part.schema.names])

        dealt = sized.mapInArrow(deal, "pass int, code long, first_id long, dimensions int, embedding array<double>")
        ordered = dealt.repartitionByRange("pass", "dimensions", "code").sortWithinPartitions("pass", "dimensions", "code")
        return ordered.mapInArrow(lambda b: _neighbour_links(b, min_cosine, window), "a long, b long")

    groups, done = connected_components(links_of(range(passes))), passes
    while True:
        found = stored(links_of(range(done, done + QUIET_PASSES)), "links")
        done += QUIET_PASSES
        of_a, of_b = (groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")) for end in "ab")
        grouped = found.join(of_a, "a", "left").join(of_b, "b", "left")
        fresh = grouped.filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
        if fresh.isEmpty():
            break
        groups = connected_components(fresh.select("a", "b").unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = distinct.join(groups, F.col("first_id") == F.col("node")).join(blocks, "component")
    members = members.withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "first_id", "copies", "embedding",
    )
    counted = paired.repartition("pair").sortWithinPartitions("pair").mapInArrow(lambda b: _count_links(b, min_cosine), "first_id long, links long")
    counted = counted.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(groups, F.col("first_id") == F.col("node"), "left").join(counted, "first_id", "left").select(
        F.col("embedding").alias("of"), F.coalesce("component", "first_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    found = given.filter("sound").join(classes, F.col("embedding") == F.col("of")).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = given.filter("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
