"""Personal data in texts: fixed patterns, and a linear-chain conditional random field beside them.

The patterns find e-mail and network addresses, card numbers and international phone numbers.
The field finds what has no fixed form: local phone numbers, addresses spelled out, names,
dates of birth, account numbers.  It knows words by their shape, except for a few that
announce such data, and learns from a small table of labelled lines.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.llm.common import numbers, run_bounds
from coldkeep.llm.secrets import BEGIN, INSIDE, OUTSIDE, PLACES, train_field

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone", "tagged")
NOT_DIGITS = re.compile(r"[^0-9]+")
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # the digit sum of twice each digit

TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_|\n")
# Words that announce personal data or are part of it when spelled out, in four languages.
HINTS = frozenset(
    """call phone tel telephone telefon teléfono mobile portable fax number ring text reach contact rufen appelez llame mail email write send schreiben
    écrivez escriba at dot arobase point arroba punto com org net de fr es example ssn social security passport iban born birth geboren né nació dob date
    name mr mrs ms dr herr frau appelle llamo address adresse lives wohne vivo street road straße rue calle""".split()
)
OFFSETS = (0, -1, 1, -2, 2)
KNOWN_TOKENS = 300_000
CHUNK_CHARACTERS = 1_000_000
LINES_AT_ONCE = 1_024
MARK = re.compile(r"\[\[(.*?)\]\](?!\])")


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each pattern's finds, by kind, then start."""
    found = [("email", *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := NOT_DIGITS.sub("", m.group())) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m.group())) <= 15]
    return found


def token_shape(token: str) -> tuple[str, str]:
    """Rough shape, and the hint word or sign itself."""
    if token.isdigit():
        return f"9{min(len(token), 7)}", ""
    if not token.isalpha():
        return "sign", token if token.isascii() else ""
    lowered = token.lower()
    case = "a" if token == lowered else "A" if token == token.upper() else "Aa"
    return case + ("1" if len(token) == 1 else ""), lowered if lowered in HINTS else ""


@cache
def _place(*parts: object) -> int:
    return zlib.crc32(repr(parts).encode()) % PLACES


def line_places(tokens: list[str]) -> list[list[int]]:
    """Places of all features of each token of a line: shapes and hints around it, and pairs of neighbours."""
    shapes = [token_shape(t) for t in tokens]
    rows = []
    for t, shape in enumerate(shapes):
        near = [(o, shapes[t + o]) for o in OFFSETS if 0 <= t + o < len(tokens)]
        pairs = [_place("pair", o, shape, other) for o, other in near if abs(o) == 1]
        rows.append([_place(o, part) for o, other in near for part in other if part] + pairs)
    return rows


def labelled_line(marked: str) -> tuple[list[str], list[int]]:
    """Tokens and tags of a line in which [[ ]] enclose personal data."""
    tokens, tags, at = [], [], 0
    for m in [*MARK.finditer(marked), None]:
        outside = TOKEN.findall(marked[at : m.start() if m else len(marked)])
        inside = TOKEN.findall(m.group(1)) if m else []
        tokens += outside + inside
        tags += [OUTSIDE] * len(outside) + [INSIDE if k else BEGIN for k in range(len(inside))]
        at = m.end() if m else at
    return tokens, tags


def examples(spark: SparkSession) -> DataFrame:
    """The labelled lines that come with the library, as ``marked``; all of them are made up."""
    lines = (Path(__file__).parent / "personal_examples.txt").read_text("utf-8").splitlines()
    return spark.createDataFrame([(line,) for line in lines], "marked string")


def train(labelled: DataFrame, most_lines: int = 5_000) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and tag changes, from at most ``most_lines`` lines, chosen by their hash."""
    rows = labelled.filter("marked is not null").select("marked").distinct().orderBy(F.xxhash64("marked"), "marked").limit(most_lines).collect()
    lines = [labelled_line(r["marked"]) for r in rows]
    return train_field([(line_places(tokens), tags) for tokens, tags in lines if tokens], steps=120) if any(t for t, _ in lines) else (np.zeros((PLACES, 3)), np.zeros((3, 3)))


class Tagger:
    """Scores the tokens of many texts at once and decodes the lines that may hold personal data."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self.shapes: dict[tuple[str, str], int] = {}
        self.known: dict[str, int] = {}
        self.single = [np.zeros((0, 3)) for _ in OFFSETS]
        self.pairs = {-1: np.zeros((0, 0, 3)), 1: np.zeros((0, 0, 3))}
        stay = moves[OUTSIDE, OUTSIDE]
        # The most that changes of tag into and out of a span can add for one token.
        self.gain = max(moves[:, BEGIN].max() - stay, moves[BEGIN:, INSIDE].max() - stay, 0.0) + max(moves[BEGIN:, OUTSIDE].max() - stay, 0.0)

    def _numbers(self, tokens: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_TOKENS:
            self.known.clear()
        for token in set(tokens).difference(self.known):
            self.known[token] = self.shapes.setdefault(token_shape(token), len(self.shapes))
        if len(self.shapes) > len(self.single[0]):
            shapes = list(self.shapes)
            self.single = [np.array([sum(self.weights[_place(o, p)] for p in s if p) for s in shapes]) for o in OFFSETS]
            self.pairs = {o: np.array([[self.weights[_place("pair", o, s, other)] for other in shapes] for s in shapes]) for o in self.pairs}
        return np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))

    def tags(self, tokens: list[str]) -> np.ndarray:
        """The best tag of each token; lines end with a line break, which stays outside."""
        shape = self._numbers(tokens)
        breaks = shape == self._numbers(["\n"])[0]
        line = np.cumsum(breaks) - breaks
        scores = self.single[0][shape]
        for role, o in enumerate(OFFSETS[1:], 1):
            to, of = (slice(-o, None), slice(None, o)) if o < 0 else (slice(None, -o), slice(o, None))
            same = ((line[to] == line[of]) & ~breaks[of] & ~breaks[to])[:, None]
            scores[to] += self.single[role][shape[of]] * same
            if o in self.pairs:
                scores[to] += self.pairs[o][shape[to], shape[of]] * same
        found = np.zeros(len(tokens), np.int8)
        hopeful = np.unique(line[~breaks & (scores[:, 1:].max(axis=1) - scores[:, 0] + self.gain > 0)])
        starts, ends = np.searchsorted(line, hopeful), np.searchsorted(line, hopeful, "right")
        ends = ends - breaks[ends - 1]
        order = np.argsort(ends - starts)
        for first in range(0, len(order), LINES_AT_ONCE):
            chosen = order[first : first + LINES_AT_ONCE]
            self._decode(scores, starts[chosen], ends[chosen], found)
        return found

    def _decode(self, scores: np.ndarray, starts: np.ndarray, ends: np.ndarray, found: np.ndarray) -> None:
        """Viterbi over several lines, shortest first: step by step for all that go on."""
        sizes, rows = ends - starts, np.arange(len(starts))
        best, back = scores[starts] + np.array([0, 0, -1e4]), []
        for t in range(1, sizes[-1]):
            own = rows[np.searchsorted(sizes, t, "right") :]
            paths = best[own, :, None] + self.moves
            back.append(paths.argmax(axis=1).astype(np.int8))
            best[own] = paths.max(axis=1) + scores[starts[own] + t]
        tag = best.argmax(axis=1)
        for t in range(sizes[-1] - 1, 0, -1):
            own = rows[np.searchsorted(sizes, t, "right") :]
            found[starts[own] + t] = tag[own]
            tag[own] = back[t - 1][np.arange(len(own)), tag[own]]
        found[starts] = tag

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of what the field finds in each text, in code points."""
        parts = [[*TOKEN.findall(t), "\n"] for t in texts]
        tags = self.tags([token for part in parts for token in part])
        results, at = [], 0
        for text, part in zip(texts, parts):
            own, at = tags[at : at + len(part)], at + len(part)
            spans: list[tuple[int, int]] = []
            if own.any():
                for tag, m in zip(own, TOKEN.finditer(text)):
                    if tag == BEGIN:
                        spans.append(m.span())
                    elif tag == INSIDE:
                        spans[-1] = (spans[-1][0], m.end())
            results.append(spans)
        return results


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """Texts in groups of about a million characters, whole and in order."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts, stops = run_bounds(ends // CHUNK_CHARACTERS)
    yield from (texts[i:j] for i, j in zip(starts, stops))


def find_personal_data(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every row of ``documents(doc_id, text)``.

    Spans are in order of kind (email, ip, card, phone, tagged), then start.  ``tagged`` are
    those that only the field finds, outside all others; it learns from ``labelled(marked)``,
    lines in which [[ ]] enclose personal data.  Without labelled lines it finds nothing.
    Null and empty texts have no spans; repeated rows have equal ones.
    """
    shared = documents.sparkSession.sparkContext.broadcast(train(labelled))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans(text: str, tagged: list[tuple[int, int]]) -> list[dict]:
        base = pattern_spans(text)
        added = [("tagged", a, b) for a, b in tagged if not any(a < d and c < b for _, c, d in base)]
        return [{"kind": k, "start": a, "end": b} for k, a, b in base + added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(*shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [spans(*x) for part in _chunks(texts) for x in zip(part, tagger.spans(part))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
