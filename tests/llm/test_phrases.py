"""Collocations against a plain count of all phrases, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from coldkeep.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n long, size int"


def made_up_rows() -> list[tuple]:
    """Invented texts with common phrases, a phrase of one repeated word, and odd rows."""
    rng = random.Random(3)
    words = ["ka", "Lo", "mi", "é", "É", "x y", "a\x1cb", "ru", "\x00"]
    stock = ["in the end", "KA lo mi ru ka", "so so so so so so", "é é"]
    rows = []
    for i in range(400):
        parts = rng.choices(stock, k=3) + rng.choices(words, k=12)
        rng.shuffle(parts)
        text = "".join(p + rng.choice([" ", "  ", "\t", ", ", "\n", ".", " "]) for p in parts)
        rows.append((i, rng.choice(["en", "en", None, "und", ""]), text, "p", 1, 2))
    return rows + [(None, None, None, "p", 1, 2), (1, "en", "", "p", 1, 2), (1, "fr", " ,.\n", "p", 1, 2), rows[0], rows[0], (7, "de", "so " * 30_000, "p", 1, 2)]


def plain_counts(rows, longest):
    counts, totals = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts, totals


def plain_collocations(rows, min_count, longest, top):
    counts, totals = plain_counts(rows, longest)
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    found = {}
    for (lang, words), a in frequent.items():
        n, size = totals[lang], len(words)
        cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, size)]
        score, k = min(cuts)
        swallowed = any(
            other == lang and len(longer) > size and b >= a and any(longer[i : i + size] == words for i in range(len(longer) - size + 1))
            for (other, longer), b in frequent.items()
        )
        if not swallowed:
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n))
    return [(lang, rank, p.decode(), -a, left, right, n, -s) for lang, rows in found.items() for rank, (s, a, p, left, right, n) in enumerate(sorted(rows)[:top], 1)]


@pytest.mark.parametrize("min_count, longest, top", [(20, 5, 2_000), (3, 4, 25), (300, 5, 10)])
def test_collocations_equal_a_plain_count(spark, min_count, longest, top):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = phrases.collocations(documents, min_count, longest, top)
    expected = plain_collocations(rows, min_count, longest, top)
    assert expected
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_rows_and_no_frequent_phrases_give_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame(made_up_rows()[:2], SCHEMA)).collect() == []


@pytest.mark.parametrize("parts", [1, 7, 50])
def test_summaries_keep_every_frequent_key_however_they_are_merged(parts):
    rng = np.random.default_rng(parts)
    keys = np.concatenate([rng.integers(0, 50, 30_000), rng.integers(50, 2**32, 200_000)]).astype(np.uint32)
    rng.shuffle(keys)
    threshold = 400
    summary = phrases.Summary(len(keys) // threshold + 1)
    for part in np.array_split(keys, parts):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    values, counts = np.unique(keys, return_counts=True)
    assert set(values[counts >= threshold]) <= set(summary.at_least(threshold))


def test_sums_beyond_64_bits_stay_exact(spark):
    big = 10**12 + 7
    frequent = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, big + 2)], "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", 10**14)], "lang string, n_words long")
    assert phrases.rank_phrases(frequent, totals).first()["score"] == 1000 * big * 10**14 // ((big + 1) * (big + 2))
