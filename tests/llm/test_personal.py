"""Personal data: patterns against a plain version, the field on lines it hasn't seen.  All data are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from coldkeep.llm import personal

SCHEMA = "doc_id long, text string, spans string, kind int"

# Made up for the test: each line holds one piece of invented personal data the labelled lines don't have.
UNSEEN = """Call us on [[555 0162 431]] today.
Telefon [[0160 5550 811]] bitte melden.
phone: [[555-0199]]
Contact [[555-017-3344]] for the keys.
Write to [[eva dot stone at example dot org]] soon.
mail me: [[b.miller (at) example.com]]
SSN [[123-45-6789]] is on file
IBAN [[DE12 5001 0517 0648 4898 90]] for the rent.
Born on [[01/02/1980]] in a village.
My name is [[Otto Klein]] and I sing.
Dr. [[Vera Hill]] will call back.
He lives at [[9 Hill Road]] with a dog.""".splitlines()
CLEAN = """There were 40 ships and 312 men on board.
It was late. The sun went down, and we ate.
Order 4952935900253052 left the house in 2019.
Der Zug kam um 12 an und fuhr um 13 weiter.
Le livre a 320 pages. Il est vieux.""".splitlines()


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


@pytest.fixture(scope="module")
def tagger(spark):
    return personal.Tagger(*personal.train(personal.examples(spark)))


def test_patterns_equal_a_plain_version():
    rng = random.Random(4)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111", "0" * 14, "1.2.3.4", "999.1.1.1", "007.0.0.255", "a@b.c", "a.b%+-c@d-e.f.g.", "@", "+1 (555) 010-9999", "+49", " ", "-", ".", "é", "字", "٣", "12", "\n", "x"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert personal.pattern_spans(text) == plain_spans(text)
    assert personal.pattern_spans("1" * 100_000 + ".1.1.1") == []


def test_decoding_finds_the_best_tags_of_each_line():
    rng = np.random.default_rng(1)
    moves = rng.normal(size=(3, 3))
    moves[0, 2] = -1e4
    tagger = personal.Tagger(np.zeros((personal.PLACES, 3)), moves)
    sizes = np.sort(rng.integers(1, 7, 30))
    starts = np.cumsum(sizes) - sizes
    scores, found = rng.normal(size=(sizes.sum(), 3)), np.zeros(sizes.sum(), np.int8)
    tagger._decode(scores, starts, starts + sizes, found)
    for start, n in zip(starts, sizes):
        def total(tags):
            return sum(scores[start + t, y] for t, y in enumerate(tags)) + sum(moves[a, b] for a, b in itertools.pairwise(tags)) - 1e4 * (tags[0] == 2)

        assert tuple(found[start : start + n]) == max(itertools.product(range(3), repeat=n), key=total)


def test_unseen_lines_are_tagged_and_clean_ones_left_alone(tagger):
    right = 0
    for marked in UNSEEN:
        start, text = marked.index("[["), marked.replace("[[", "").replace("]]", "")
        right += tagger.spans([text])[0] == [(start, marked.index("]]") - 2)]
    assert right >= len(UNSEEN) - 1
    assert tagger.spans(CLEAN) == [[]] * len(CLEAN)


def test_odd_rows_and_tables(spark):
    texts = [None, "", "\n\n", "Call 555 0162 431 or a@b.c\nor 1.2.3.4", "x " * 300_000 + "\nphone: 555-0199"]
    rows = [(k, t, "s", 1) for k, t in enumerate(texts)] + [(None, texts[3], "s", 1), (3, texts[3], "s", 1)]
    found = personal.find_personal_data(spark.createDataFrame(rows, SCHEMA), personal.examples(spark))
    spans = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found.collect()]
    mixed = [("email", 21, 26), ("ip", 30, 37), ("tagged", 5, 17)]
    assert spans == [(0, []), (1, []), (2, []), (3, mixed), (4, [("tagged", 600_008, 600_016)]), (None, mixed), (3, mixed)]
    nothing = spark.createDataFrame([], "marked string")
    assert personal.find_personal_data(spark.createDataFrame([], SCHEMA), nothing).collect() == []
    assert [tuple(s) for s in personal.find_personal_data(spark.createDataFrame(rows[3:4], SCHEMA), nothing).first()["spans"]] == mixed[:2]
