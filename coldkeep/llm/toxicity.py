"""Toxicity scores from a sparse logistic regression over hashed word pairs.

Features are words, neighbouring words and words with one between them, hashed to a fixed
number of places.  FTRL-proximal training gives each place its own rate and sets most
weights to exactly zero, so the model is small whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldkeep.llm.common import lower_words, numbers, texts_of

HASH_BITS = 20
PUNCTUATION = b".,;:!?\"'()[]{}*_|"
KNOWN_WORDS = 500_000
FIRST, SECOND, GAP = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


class _WordHashes(dict):
    """Word to hash, without the punctuation around it; forgets all when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.strip(PUNCTUATION))
        return value


def text_features(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Places of a text's features, repeats included; place 0 is in every text."""
    words = lower_words(text)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs, skips = h[:-1] * FIRST + h[1:] * SECOND, h[:-2] * FIRST + h[2:] * GAP
    found = np.concatenate([h * FIRST, pairs, skips]) >> np.uint64(64 - HASH_BITS)
    return np.append(found.astype(np.int64), 0)


def train_ftrl(rows: list[tuple[np.ndarray, float]], epochs: int = 5, rate: float = 1.0, l1: float = 8.0, l2: float = 0.0) -> np.ndarray:
    """Weights of a logistic regression over present features, one row after another."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(epochs):
        for at, label in rows:
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / rate * w
            n[at] += slope * slope
    return weights(slice(None))


def train_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 12_000, seed: int = 0) -> np.ndarray | None:
    """Weights learned from ``labels(doc_id, toxic)`` and the texts they name; None without labels.

    Training takes at most ``most_rows`` labelled documents, chosen by a hash of their id, in
    one task.  What it returns has one weight a place at most.
    """
    chosen = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = chosen.withColumn("turn", F.xxhash64("doc_id", F.lit(seed))).orderBy("turn", "doc_id").limit(most_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            places = [np.unique(text_features(t, hashes)).astype(np.int32) for t in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("turn"), batch.column("label"), pa.array(places, pa.list_(pa.int32()))], ["turn", "label", "places"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.array(at), y) for b in batches for at, y in zip(map(lambda p: p.values.to_numpy(), b.column("places")), b.column("label").to_pylist())]
        if rows:
            weights = train_ftrl(rows)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(weights[at], 0.0))], ["place", "weight"])

    features = sample.select("turn", F.col("label").cast("int"), "text").mapInArrow(featurize, "turn long, label int, places array<int>")
    model = features.repartition(1).sortWithinPartitions("turn").mapInArrow(train, "place long, weight double").toArrow()
    if not model.num_rows:
        return None
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[numbers(model.column("place"))[:-1]] = numbers(model.column("weight"))[:-1]
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column | None = None, most_rows: int = 12_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) of every row of ``documents(doc_id, text)``.

    ``held_out`` is a condition on ``doc_id`` that keeps labels out of the training.  Null and
    empty texts get the score of a text without known features; without any labels every
    score is 0.  Repeated rows get equal scores.
    """
    usable = labels.select("doc_id", "toxic") if held_out is None else labels.select("doc_id", "toxic").filter(~held_out)
    weights = train_toxicity(documents, usable, most_rows)
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # 4 bytes a place

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, model = _WordHashes(), shared.value
        for batch in batches:
            scores = [0.0] * batch.num_rows if model is None else [_score(t, hashes, model) for t in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def _score(text: bytes | None, hashes: dict[bytes, int], weights: np.ndarray) -> float:
    places = text_features(text, hashes)
    places = np.unique(places[weights[places] != 0])
    return float(1 / (1 + np.exp(-np.clip(weights[places].sum(dtype=np.float64), -30, 30))))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, most_rows: int = 12_000) -> DataFrame:
    """``documents`` without the rows that score ``threshold`` or more; same columns."""
    shared = documents.sparkSession.sparkContext.broadcast(train_toxicity(documents, labels, most_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, model = _WordHashes(), shared.value
        for batch in batches:
            yield batch if model is None else batch.filter(pa.array([_score(t, hashes, model) < threshold for t in texts_of(batch.column("text"))], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
