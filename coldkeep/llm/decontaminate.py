"""Benchmark passages in training documents, found by spaced seeds and verified word by word.

A seed hashes some words of a window under a fixed mask and ignores the rest.  The masks are
chosen so that, whichever words are replaced, one mask ignores them all.  Seeds of all
documents meet those of the benchmark, and the two windows behind a hit are compared word by
word.  DataFrame functions only.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_SEEDS = 1_000_000  # about 150 bytes each


def masks(size: int, replaced: int) -> list[tuple[int, ...]]:
    """Positions that each mask reads in a window of ``size`` words.

    The window is cut into two parts more than words may differ, and every mask leaves out as
    many parts as words may differ.
    """
    parts = min(replaced + 2, size)
    left_out = combinations(range(parts), replaced)
    return [tuple(k for k in range(size) if k * parts // size not in gone) for gone in left_out]


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _windows(texts: DataFrame, shortest: int, longest: int) -> DataFrame:
    """A row for each word that has ``shortest`` words from there on, with up to ``longest`` of them as ``part``."""
    starts = texts.filter(F.size("words") >= shortest).withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - shortest)))
    return starts.withColumn("part", F.slice("words", F.col("start") + 1, longest)).drop("words")


def _seeds(size: int, similarity: float) -> list[Column]:
    """The seeds of the first ``size`` words of ``part``, each with that size."""
    chosen = masks(size, size - math.ceil(size * similarity))
    return [
        F.struct(F.lit(size).alias("window"), F.xxhash64(F.lit(size), F.lit(n), *(F.get("part", F.lit(k)) for k in mask)).alias("seed"))
        for n, mask in enumerate(chosen)
    ]


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = 13, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``equal_words`` and ``window`` of each leak found.

    A document leaks an item if ``window`` words in a row (the whole item, if it is shorter)
    are the same in at least ``similarity`` of the places; no such leak is missed.
    ``first_word`` is where the item begins, or would begin, in the document; the largest
    overlap of each pair is returned.

    Null texts and texts without letters or digits leak nothing.  Repeated rows and items count
    once.  Very short items are found wherever their words occur.  The benchmark's seeds are
    broadcast up to ``MOST_BROADCAST_SEEDS``, counted first; beyond that both sides are shuffled.
    """
    bare = F.regexp_replace("text", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    items = benchmark.filter(bare != "").select("item_id", _word_hashes(bare).alias("words")).distinct()
    sizes = sorted(row[0] for row in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()) or [window]

    def asked_of(size: int) -> DataFrame:
        of_size = items.filter(F.least(F.size("words"), F.lit(window)) == size)
        return _windows(of_size, size, size).select("item_id", F.col("start").alias("item_start"), F.col("part").alias("wanted"), F.inline(F.array(*_seeds(size, similarity))))

    asked = reduce(DataFrame.unionByName, map(asked_of, sizes))
    if asked.limit(MOST_BROADCAST_SEEDS + 1).count() <= MOST_BROADCAST_SEEDS:
        asked = F.broadcast(asked)
    texts = documents.filter("text is not null").select("doc_id", _word_hashes(F.col("text")).alias("words"))
    every_seed = F.array(*(seed for size in sizes for seed in _seeds(size, similarity)))
    hits = _windows(texts, sizes[0], sizes[-1]).select("doc_id", "start", "part", F.inline(every_seed)).join(asked, ["seed", "window"])
    same = F.zip_with(F.slice("part", F.lit(1), F.col("window")), "wanted", lambda a, b: F.when(a == b, 1).otherwise(0))
    equal = hits.select(
        "doc_id", "item_id", "window", (F.col("start") - F.col("item_start")).alias("first_word"),
        F.aggregate(same, F.lit(0), lambda total, x: total + x).alias("equal_words"),
    ).filter(F.col("equal_words") >= F.ceil(F.col("window") * F.lit(similarity)))
    return equal.groupBy("doc_id", "item_id").agg(F.max(F.struct("equal_words", -F.col("first_word"), "window")).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.equal_words", "best.window"
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 13, similarity: float = 0.8, fewest_words: int = 5) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; same columns.

    Each row is judged by its own text, whatever its doc_id: rows without one, or that share
    one, stay if their text is clean.  Null and empty texts stay.  Items of fewer than
    ``fewest_words`` words drop nothing, as clean texts hold them by chance.
    """
    words = F.size(F.filter(F.split("text", r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    texts = documents.select(F.md5("text").alias("doc_id"), "text")
    leaks = benchmark_overlaps(texts, benchmark.filter(words >= fewest_words), window, similarity)
    leaks = leaks.select(F.col("doc_id").alias("leaking")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(leaks, F.md5("row.text") == F.col("leaking"), "left_anti").select("row.*")
