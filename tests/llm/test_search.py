"""Ranked search against plain scoring of every document, on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldkeep.llm import search

SCHEMA = "doc_id long, text string, item long, score long, rank int, sizes string"


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def made_up_rows() -> list[tuple]:
    """Invented texts of a skewed vocabulary, with ties, very long and odd rows."""
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mi", "é", "É", "7x") for b in ("", "n", "st", "ra", "字", " z", "\x85")]
    common = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, common, k=rng.choice([1, 3, 20, 150]))) for _ in range(1_300)]
    texts += [texts[5], texts[5].upper(), None, "", " -_\x7f ", "ka " * 50_000, " ".join(f"w{k}" for k in range(30_000))]
    rows = [(i, t, 1, 2, 3, "s") for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, "kan kan lost", 1, 2, 3, "s"), (None, None, 1, 2, 3, "s")]


def plain_search(rows, items, top):
    documents = [(d, Counter(terms(t))) for d, t, *_ in rows]
    sizes = [c.total() for _, c in documents]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(t for _, c in documents for t in c)
    found = []
    for item_id, text in set(items):
        scored = []
        for (doc_id, counts), size in zip(documents, sizes):
            m = 100 - 25 + 25 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return found


@pytest.mark.parametrize("top, at_once", [(20, 256), (3, 10)])
def test_search_equals_scoring_every_document(spark, monkeypatch, top, at_once):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", at_once)
    rows = made_up_rows()
    rng = random.Random(2)
    items = [(k, " ".join(rng.choices((rows[k * 3][1] or "x").split() or ["x"], k=12)), "extra") for k in range(40)]
    items += [(100, None, "a"), (101, "", "a"), (102, "nowhere", "a"), (3, "ka ka ka w7", "a"), items[4], (None, "lost w9", "b"), (104, "ka kan lost 7x mi " * 300, "b")]
    index = search.build_index(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = search.search(index, spark.createDataFrame(items, "item_id long, text string, doc_id string"), top)
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_search(rows, [i[:2] for i in items], top), key=order)


def test_bounds_never_fall_below_scores_and_pass_over_most_documents():
    rng = random.Random(5)
    vocabulary, common = [b"t%d" % k for k in range(4_000)], [1 / (k + 1) for k in range(4_000)]
    hashes = search._Hashes()
    documents = [(k, np.array([hashes[t] for t in rng.choices(vocabulary, common, k=200)], np.uint64)) for k in range(900)]
    row = search._index_row(documents).to_pylist()[0]
    asked = search.Questions([b" ".join(rng.choices(vocabulary, k=15)) for _ in range(30)])
    held_by = [sum(t in own for own in (set(d.tolist()) for _, d in documents)) for t in asked.terms.tolist()]
    asked.weigh(len(documents), np.array(held_by))
    block = search._Row(row, asked, len(documents), 200 * len(documents))
    bound = block.bounds()
    items, places = np.indices(bound.shape).reshape(2, -1)
    scores = block.scores(items, places).reshape(bound.shape)
    assert (bound >= scores).all()
    twentieth = -np.sort(-scores, axis=1)[:, 19]
    assert (bound >= twentieth[:, None]).sum() < 1.5 * (scores >= twentieth[:, None]).sum() < 0.25 * bound.size


def test_empty_tables_find_nothing(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(made_up_rows()[:3], SCHEMA)
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert search.search(search.build_index(none), items).collect() == []
    assert search.search(search.build_index(some), items.limit(0)).collect() == []


def test_files_of_the_index_hold_few_rows(spark):
    """Readers take a file's rows at once, and a row is large.  Documents of like length share one."""
    documents = spark.createDataFrame([(k, "word " * 2**k) for k in range(10)], "doc_id long, text string").coalesce(1)
    rows = search.build_index(documents).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in rows) == 10 and max(r["count"] for r in rows) <= 4
