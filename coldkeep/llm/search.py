"""Ranked word search over bit-sliced Bloom signatures.

Each document has a Bloom signature of its terms; a second and a third level hold the terms
that occur twice and four times.  Signatures of up to 1,024 documents of like length are
stored bit by bit: a slice is a bitmap over these documents.  The slices of a term show every
document that has it, and a few that don't.  Weighted sums of slices thus give an upper bound
for each document's score.  Documents whose bound stays below the best scores found so far are
passed over, and all others are scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldkeep.llm.common import numbers, run_bounds, stored, texts_of

# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
PREPARED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

MOST_DOCUMENTS = 1_024  # in one row of the index
DOCUMENT_SHIFT = np.uint64(54)  # an entry is the document's place in its row, then 54 bits of the term's hash
TERM = np.uint64((1 << 54) - 1)
MOST_TERMS = 1_000_000
ROWS_A_FILE = 4  # a row of the index takes up to some 16 MB
KNOWN_TERMS = 400_000
LEVELS = (1, 2, 4)  # occurrences from which a term is in the signature's level
SPREAD = tuple(map(np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)))  # one bit of the signature for each
BITS_A_TERM = 24
WIDEST = 1 << 20
ITEMS_AT_ONCE = 256

INDEX = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("width", pa.int32()), ("slices", pa.binary()), ("entries", pa.binary()), ("counts", pa.binary()),
])
INDEX_DDL = "doc_ids array<long>, sizes array<long>, width int, slices binary, entries binary, counts binary"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or b"").translate(PREPARED).split()


class _Hashes(dict):
    """Term to its hash; forgets all when it grows too large."""

    def __missing__(self, term: bytes) -> int:
        if len(self) >= KNOWN_TERMS:
            self.clear()
        self[term] = value = xxhash.xxh64_intdigest(term) >> 10
        return value


def signature_bits(values: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The bits of a signature that stand for each term in one level."""
    grown = values + np.uint64(level)
    return [((grown * by) >> np.uint64(32)).astype(np.int64) & (width - 1) for by in SPREAD]


def _index_row(documents: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    sizes = np.array([len(t) for _, t in documents])
    keys = np.sort(np.concatenate([t for _, t in documents]) | np.repeat(np.arange(len(documents), dtype=np.uint64) << DOCUMENT_SHIFT, sizes))
    starts, ends = run_bounds(keys)
    entries, counts = keys[starts], (ends - starts).astype(np.uint32)
    owner = (entries >> DOCUMENT_SHIFT).astype(np.int64)
    most = int(np.bincount(owner, minlength=1).max(initial=1))
    width = min(1 << (BITS_A_TERM * most - 1).bit_length(), WIDEST)
    bits = np.zeros((width, -len(documents) % 8 + len(documents)), bool)
    for level in LEVELS:
        often = counts >= level
        for place in signature_bits(entries[often] & TERM, level, width):
            bits[place, owner[often]] = True
    row = [[d for d, _ in documents], sizes, width, np.packbits(bits, axis=1).tobytes(), entries.tobytes(), counts.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, INDEX)], schema=INDEX)


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of like length share a row, so that a long one doesn't widen the others' signatures."""
    hashes, held = _Hashes(), {}
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text"))):
            found = terms(text)
            alike = held.setdefault(len(found).bit_length(), [])
            alike.append((doc_id, np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))))
            if len(alike) == MOST_DOCUMENTS or len(alike) << len(found).bit_length() > MOST_TERMS:
                yield _index_row(held.pop(len(found).bit_length()))
    yield from map(_index_row, held.values())


def build_index(documents: DataFrame) -> DataFrame:
    """Index ``documents(doc_id, text)`` as a stored table, a row for up to 1,024 documents.

    It serves any number of searches.  A task holds the terms of a few thousand documents.
    """
    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index_rows, INDEX_DDL), "search-index", ROWS_A_FILE)


class Questions:
    """A set of items to search for: their distinct terms, and each item's terms with weights."""

    def __init__(self, texts: list[bytes | None]):
        hashes, counted = _Hashes(), [Counter(terms(t)) for t in texts]
        wanted = [(item, hashes[t], n) for item, found in enumerate(counted) for t, n in found.items()]
        self.n_items = len(texts)
        self.item, value, self.repeats = (np.array(c, k) for c, k in zip(zip(*wanted) if wanted else ([], [], []), (np.int64, np.uint64, np.int64)))
        self.terms, self.term = np.unique(value, return_inverse=True)
        self.weight = np.zeros(len(wanted), np.int64)

    def weigh(self, n_documents: int, held_by: np.ndarray) -> None:
        """Weigh terms by how few of all documents hold them."""
        weights = np.array([np.floor(1000 * np.log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in held_by], np.int64)
        self.weight = self.repeats * weights[self.term] if len(weights) else self.weight


def _holders(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents holding each wanted term, as counted by one task."""
    total = np.zeros(len(wanted), np.int64)
    for entries in (e.as_py() for b in batches for e in b.column("entries")):
        found = np.frombuffer(entries, np.uint64) & TERM
        at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
        total += np.bincount(at[wanted[at] == found], minlength=len(wanted))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["term", "n"])


def term_score(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences of a term of weight 1 add to a document's score; grows with the count."""
    return 1_000_000_000 * count // np.maximum(1000 * count + 12 * damping, 1)


class _Row:
    """One row of the index, ready for bounds and exact scores."""

    def __init__(self, row: dict, asked: Questions, n_documents: int, n_terms: int):
        self.asked, sizes = asked, np.array(row["sizes"], np.int64)
        self.doc_ids = row["doc_ids"]
        # In Python integers first: the product may pass 64 bits.
        self.damping = np.array([75 + 25 * int(n) * n_documents // n_terms for n in sizes], np.int64)
        self.sizes, self.row = sizes, row

    def bounds(self) -> np.ndarray:
        """An upper bound of every document's score for every item."""
        asked, width = self.asked, self.row["width"]
        slices = np.frombuffer(self.row["slices"], np.uint8).reshape(width, -1)
        tops = [term_score(np.minimum(most, self.sizes), self.damping) for most in (LEVELS[1] - 1, LEVELS[2] - 1)]
        tops.append(term_score(self.sizes, self.damping))
        starts, _ = run_bounds(asked.item)
        bound = np.zeros((asked.n_items, len(self.sizes)), np.int64)
        before = np.zeros_like(self.sizes)
        for level, top in zip(LEVELS, tops):
            holds = np.bitwise_and.reduce([slices[place] for place in signature_bits(asked.terms, level, width)])
            holds = np.unpackbits(holds[asked.term], axis=1, count=len(self.sizes))
            bound[asked.item[starts]] += np.add.reduceat(holds * asked.weight[:, None], starts) * (top - before)
            before = top
        return bound

    def scores(self, items: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """The exact score of each pair of an item and a document."""
        entries, counts = np.frombuffer(self.row["entries"], np.uint64), np.frombuffer(self.row["counts"], np.uint32)
        starts, ends = np.searchsorted(self.asked.item, items), np.searchsorted(self.asked.item, items, "right")
        sizes = ends - starts
        pair = np.repeat(np.arange(len(items)), sizes)
        which = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[pair]
        key = self.asked.terms[self.asked.term[which]] | documents[pair].astype(np.uint64) << DOCUMENT_SHIFT
        at = np.minimum(np.searchsorted(entries, key), len(entries) - 1)
        found = entries[at] == key
        pair, which, count = pair[found], which[found], counts[at[found]].astype(np.int64)
        parts = self.asked.weight[which] * term_score(count, self.damping[documents[pair]])
        total = np.zeros(len(items), np.int64)
        np.add.at(total, pair, parts)
        return total


class _Best:
    """The best documents of each item so far, and the score a further one has to reach."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.item = self.score = self.doc_id = np.zeros(0, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        good = score >= self.least[item]
        item, score, doc_id = (np.concatenate(x) for x in ((self.item, item[good]), (self.score, score[good]), (self.doc_id, doc_id[good])))
        order = np.lexsort((doc_id, -score, item))
        item, score, doc_id = item[order], score[order], doc_id[order]
        starts, ends = run_bounds(item)
        rank = np.arange(len(item)) - np.repeat(starts, ends - starts)
        last = rank == self.top - 1
        self.least[item[last]] = np.maximum(score[last], 1)
        self.item, self.score, self.doc_id = (x[rank < self.top] for x in (item, score, doc_id))


NO_ID = np.iinfo(np.int64).max  # stands for null and so comes last


def _best_documents(batches: Iterator[pa.RecordBatch], asked: Questions, n_documents: int, n_terms: int, top: int) -> Iterator[pa.RecordBatch]:
    best = _Best(asked.n_items, top)
    for row in (b.slice(k, 1).to_pylist()[0] for b in batches for k in range(b.num_rows)):
        if not row["entries"]:
            continue
        block = _Row(row, asked, n_documents, n_terms)
        doc_ids = np.array([NO_ID if d is None else d for d in block.doc_ids], np.int64)
        bound = block.bounds()
        # The most promising documents first: their scores rule out most of the others.
        likely = np.argpartition(-bound, min(top, bound.shape[1] - 1), axis=1)[:, :top]
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, likely, True, axis=1)
        for chosen in (first, ~first):
            items, documents = np.nonzero(chosen & (bound >= best.least[:, None]))
            if len(items):
                best.add(items, block.scores(items, documents), doc_ids[documents])
    columns = [pa.array(best.item), pa.array(best.doc_id, mask=best.doc_id == NO_ID), pa.array(best.score)]
    yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])


def search(index: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents of an index for each row of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.  A term adds more the rarer it is
    and the oftener it occurs, less so in long documents.  Documents that share no term with an
    item are left out; equal scores go by doc_id, null last.

    Null and empty texts find nothing; equal items count once, and texts that share an item_id
    are ranked each for itself.  Documents without a doc_id are found like others.  Repeated
    documents are each found.  Terms are compared by 54 bits of their hash.  Items are taken in
    groups of some 256, each against all documents.
    """
    spark = index.sparkSession
    n_documents, n_terms = index.select(F.explode("sizes").alias("n")).filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    items = stored(items.select("item_id", "text").distinct(), "search-items")
    n_groups = 1 + items.count() // ITEMS_AT_ONCE
    found = []
    for group in range(n_groups):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_groups)) == group).toArrow()
        asked = Questions(texts_of(own.column("text").combine_chunks()))
        if not n_documents or not len(asked.terms):
            continue
        held_by = index.select("entries").mapInArrow(lambda b, wanted=asked.terms: _holders(b, wanted), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(len(asked.terms), np.int64)
        total[numbers(held_by.column("term"))] = numbers(held_by.column("n"))
        asked.weigh(n_documents, total)
        best = index.mapInArrow(lambda b, asked=asked: _best_documents(b, asked, n_documents, n_terms, top), "item long, doc_id long, score long")
        names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(own.num_rows)), "item_id": own.column("item_id")}))
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found)
