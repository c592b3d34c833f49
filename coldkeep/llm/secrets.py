"""Secrets in texts: fixed patterns, and a linear-chain conditional random field beside them.

The patterns find what always looks the same.  The field tags each token of a line as
beginning a secret, inside one or outside, from the token's shape, its neighbours and the
document around it.  It learns from the patterns' own finds on a bounded sample, and so
also marks values of the same kind behind names the patterns don't list.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.llm.common import numbers

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "tagged")
TOKEN = re.compile(r"[\w+/.-]+=*|[^\w\s]|\n")

# Words that tend to stand before a secret; all other words count by their shape alone.
HINTS = frozenset("password passwd passphrase pwd secret token key apikey api_key api auth bearer credential credentials access private = : \" ' ` | ,".split())

OUTSIDE, BEGIN, INSIDE = range(3)
PLACES = 1 << 12  # hashed features
TRAINED_LINE = 48  # tokens of a line that training uses
KNOWN_TOKENS = 300_000
OFFSETS = (0, -1, -2, 1)  # the token itself and the neighbours that count


def pattern_spans(text: str) -> list[tuple[int, str, int, int]]:
    """``start``, ``kind``, ``end`` and start of the secret value of each pattern's finds."""
    lowered, found = text.lower(), []
    if any(name in lowered for name in NAMES):
        found += [(m.start(), "assign", m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def token_shape(token: str) -> tuple[str, int, int, str]:
    """Kinds of characters, size class, how mixed letters and digits are, and the hint word."""
    lowered = token.lower()
    size = min(len(token).bit_length(), 5) + (len(token) >= 20)
    kinds = ("a" if token != token.upper() else "") + ("A" if token != lowered else "") + ("" if token.isascii() else "u")
    if token.isalpha():
        return kinds, size, 0, lowered if lowered in HINTS else ""
    digits = sum(map(str.isdigit, token))
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
    kinds += ("9" if digits else "") + ("+" if any(c in "+/.-_=" for c in token) else "")
    return kinds, size, min(8 * switches // len(token), 4), lowered if lowered in HINTS else ""


def _place(*parts: object) -> int:
    return zlib.crc32(repr(parts).encode()) % PLACES


@lru_cache(maxsize=10_000)
def shape_places(shape: tuple[str, int, int, str]) -> list[list[int]]:
    """Places of the features a token gives to itself and to each neighbour."""
    kinds, size, switches, hint = shape
    own = [_place("size", kinds, size), _place("mix", kinds, switches, size > 4), _place("hint", hint)]
    return [own, *([_place(offset, "hint", hint), _place(offset, "shape", kinds, size > 4)] for offset in OFFSETS[1:])]


def file_place(tokens: list[str]) -> int:
    """The document's feature: how much of it is signs of settings or code."""
    signs = sum(map(tokens.count, ("=", "{", ";", "<")))
    return _place("file", min(int(40 * signs / max(len(tokens), 1)), 4))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_field(lines: list[tuple[list[list[int]], list[int]]], steps: int = 40, rate: float = 0.15, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of tag changes that maximise the likelihood of the tagged lines.

    Full gradients by the forward-backward recursion over all lines at once, with Adam steps.
    """
    lines = [(places[:TRAINED_LINE], tags[:TRAINED_LINE]) for places, tags in lines if places]
    longest, width = max(len(t) for _, t in lines), max(len(p) for places, _ in lines for p in places)
    at, gold, on = np.full((len(lines), longest, width), PLACES), np.zeros((len(lines), longest), int), np.zeros((len(lines), longest), bool)
    for k, (places, tags) in enumerate(lines):
        on[k, : len(tags)], gold[k, : len(tags)] = True, tags
        for t, p in enumerate(places):
            at[k, t, : len(p)] = p
    truth = np.eye(3)[gold] * on[..., None]
    pairs = on[:, 1:]
    true_moves = np.einsum("kta,ktb->ab", truth[:, :-1] * pairs[..., None], truth[:, 1:])
    weights, moves = np.zeros((PLACES + 1, 3)), np.zeros((3, 3))
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, moves)]
    for step in range(1, steps + 1):
        moves[OUTSIDE, INSIDE] = -1e4  # a secret starts with its beginning
        scores = weights[at].sum(axis=2)
        scores[:, 0, INSIDE] = -1e4
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            forward[:, t] = np.where(on[:, t, None], scores[:, t] + _log_sum(forward[:, t - 1, :, None] + moves, 1), forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            following = _log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(on[:, t + 1, None], following, 0.0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        chance = np.exp(forward + backward - total) * on[..., None]
        joint = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None]
        slope_moves = true_moves - (np.exp(np.minimum(joint, 0)) * pairs[..., None, None]).sum(axis=(0, 1))
        miss = np.repeat((truth - chance).reshape(-1, 3), width, axis=0)
        slope = np.stack([np.bincount(at.ravel(), miss[:, y], PLACES + 1) for y in range(3)], 1)
        slope[PLACES] = 0
        for x, g, (m, v) in ((weights, slope / len(lines), state[0]), (moves, slope_moves / len(lines), state[1])):
            g = g - decay * np.where(x > -1e3, x, 0)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    moves[OUTSIDE, INSIDE] = -1e4
    return weights[:PLACES], moves


def viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tag sequence for one line."""
    best, back = scores[0] + np.array([0, 0, -1e4]), []
    for row in scores[1:]:
        paths = best[:, None] + moves
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    tags = [int(best.argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def tagged_lines(text: str) -> Iterator[tuple[int, list[str], list[int]]]:
    """The document's feature, the tokens and the tags of each line, tagged by the patterns' finds."""
    matches = list(TOKEN.finditer(text))
    values = [(start, end) for _, _, end, start in pattern_spans(text)]
    file = file_place([m.group() for m in matches])
    for newline, line in groupby(matches, lambda m: m.group() == "\n"):
        if not newline:
            line = list(line)
            inside = [next((k for k, (a, b) in enumerate(values) if a <= m.start() < b), None) for m in line]
            tags = [OUTSIDE if k is None else INSIDE if t and inside[t - 1] == k else BEGIN for t, k in enumerate(inside)]
            yield file, [m.group() for m in line], tags


def line_places(file: int, tokens: list[str]) -> list[list[int]]:
    """Places of all features of each token of a line."""
    given = [shape_places(token_shape(t)) for t in tokens]
    return [[file, *(p for role, o in enumerate(OFFSETS) if 0 <= t + o < len(tokens) for p in given[t + o][role])] for t in range(len(tokens))]


class _TokenRows(dict):
    """Token to the row of its shape's scores; forgets tokens, never shapes, when it grows too large."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights, self.shapes, self.scores = weights, {}, []

    def __missing__(self, token: str) -> int:
        if len(self) > KNOWN_TOKENS:
            self.clear()
        shape = token_shape(token)
        if shape not in self.shapes:
            self.shapes[shape] = len(self.scores)
            self.scores.append([self.weights[p].sum(axis=0) for p in shape_places(shape)])
        self[token] = row = self.shapes[shape]
        return row


class SecretTagger:
    """Tags whole texts; lines in which nothing can beat "outside" are passed over.

    The most a path can gain over staying outside is, per token, its own score plus the best
    changes of tag into and out of a secret.  Where no token gains, the line has no secret.
    """

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves, self.rows = weights, moves, _TokenRows(weights)
        stay = moves[OUTSIDE, OUTSIDE]
        self.gain = max(moves[:, BEGIN].max() - stay, moves[BEGIN:, INSIDE].max() - stay, 0.0) + max(moves[BEGIN:, OUTSIDE].max() - stay, 0.0)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret, in code points."""
        tokens = TOKEN.findall(text)
        if not tokens:
            return []
        rows = np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))
        breaks = rows == self.rows["\n"]
        line = np.cumsum(breaks)
        table = np.array(self.rows.scores)
        scores = table[rows, 0] + self.weights[file_place(tokens)]
        for role, offset in enumerate(OFFSETS[1:], 1):
            to, of = (slice(-offset, None), slice(None, offset)) if offset < 0 else (slice(None, -offset), slice(offset, None))
            same = (line[to] == line[of]) & ~breaks[of]
            scores[to] += table[rows[of], role] * same[:, None]
        hopeful = np.unique(line[~breaks & (scores[:, 1:].max(axis=1) - scores[:, 0] + self.gain > 0)])
        if not len(hopeful):
            return []
        matches, found = list(TOKEN.finditer(text)), []
        for start, end in zip(np.searchsorted(line, hopeful), np.searchsorted(line, hopeful, "right")):
            start += breaks[start]
            for k, tag in enumerate(viterbi(scores[start:end], self.moves), start):
                if tag == BEGIN:
                    found.append((matches[k].start(), matches[k].end()))
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], matches[k].end())
        return found


def train_tagger(documents: DataFrame, most_documents: int = 1_000, most_lines: int = 2_000, seed: int = 0) -> tuple[np.ndarray, np.ndarray] | None:
    """Train on at most ``most_documents`` documents with a pattern's find and as many others.

    Documents are chosen by a hash of their id; one task takes ``most_lines`` of their lines,
    those with finds first.  None if no pattern finds anything.
    """
    named = documents.filter("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("turn"))
    likely = F.col("text").rlike(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}")
    chosen = [named.filter(which).select("doc_id", "turn").orderBy("turn", "doc_id").limit(most_documents) for which in (likely, F.lit(True))]
    sample = named.drop("turn").join(F.broadcast(chosen[0].unionByName(chosen[1]).distinct()), "doc_id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = [line for b in batches for text in b.column("text").to_pylist() for line in tagged_lines(text)]
        finds, others = ([line for line in lines if any(line[2][:TRAINED_LINE]) is with_find] for with_find in (True, False))
        if finds:
            chosen = finds[: most_lines // 2] + others[:: len(others) // (most_lines // 2) + 1]
            weights, moves = train_field([(line_places(file, tokens), tags) for file, tokens, tags in chosen])
            at = np.flatnonzero(np.abs(weights).sum(axis=1))
            values = np.concatenate([weights[at], moves])
            yield pa.RecordBatch.from_arrays([pa.array(np.append(at, [PLACES, PLACES + 1, PLACES + 2])), *map(pa.array, values.T.copy())], ["place", "outside", "begin", "inside"])

    schema = "place long, outside double, begin double, inside double"
    model = sample.repartition(1).sortWithinPartitions("turn", "doc_id").select("text").mapInArrow(train, schema).toArrow()
    if not model.num_rows:
        return None
    weights = np.zeros((PLACES + 3, 3))
    weights[numbers(model.column("place"))] = np.stack([numbers(model.column(c)) for c in ("outside", "begin", "inside")], 1)
    return weights[:PLACES], weights[PLACES:]


def find_secrets(documents: DataFrame, most_documents: int = 1_000) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every document.

    Spans are in order of start, then kind: assignments, access keys, long hexadecimal
    strings, and ``tagged`` for what only the field finds, outside all other spans.
    Null and empty texts have no spans; repeated rows have equal ones.
    """
    model = train_tagger(documents, most_documents)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = SecretTagger(*shared.value) if shared.value else None
        for batch in batches:
            rows = []
            for text in (t.as_py() or "" for t in batch.column("text")):
                base = [(a, k, b) for a, k, b, _ in pattern_spans(text)]
                added = [(a, "tagged", b) for a, b in tagger.spans(text) if not any(a < d and c < b for c, _, d in base)] if tagger else []
                rows.append([{"kind": k, "start": a, "end": b} for a, k, b in sorted(base + added, key=lambda s: (s[0], KINDS.index(s[1])))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
