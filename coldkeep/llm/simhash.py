"""SimHash near-duplicates: fingerprints, and links between those that differ in few bits.

A fingerprint is cut into 32 segments of two bits, and the bits set in each segment are
counted.  The Manhattan distance of two such count vectors never exceeds the number of
differing bits.  The vectors' axes are dealt to ``max_distance + 3`` blocks; vectors within
``max_distance`` are equal in all but ``max_distance`` blocks, so they share a grid cell on
at least one choice of three blocks.  Rows that share a cell are compared: first by the
Manhattan distance, then exactly by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.llm.common import lower_words, numbers, run_bounds, stored, texts_of, whole_runs
from coldkeep.llm.components import connected_components

SEED = 42
PAIRS = np.uint64(0x5555555555555555)  # the low bit of each two-bit segment
LANES = np.uint64(0x0001000100010001)  # the low bit of each 16-bit lane
LANE_MAX = 65_535
SMALL_RUN = 16
BUFFERED = 1_000_000


def text_fingerprints(texts: list[bytes | None], shingle_words: int = 3) -> np.ndarray:
    """64-bit SimHash of each text over its word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 values.  Shorter texts
    are one shingle; texts without words get zero.
    """
    out, hashes, owners, held = np.zeros(len(texts), np.uint64), [], [], 0
    for at, text in enumerate(texts):
        words = lower_words(text)
        if not words:
            continue
        n = max(1, len(words) - shingle_words + 1)
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
        hashes.append(np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n))
        owners.append(at)
        held += n
        if held > BUFFERED:
            out[owners] = _majorities(hashes)
            hashes, owners, held = [], [], 0
    if owners:
        out[owners] = _majorities(hashes)
    return out


def _majorities(groups: list[np.ndarray]) -> np.ndarray:
    """The majority of each bit in each group, counting four bits at a time in 16-bit lanes."""
    sizes = np.array([len(g) for g in groups])
    begins = np.cumsum(sizes) - sizes
    pieces = [np.arange(b, b + n, LANE_MAX) for b, n in zip(begins, sizes)]  # no lane may overflow
    starts, first = np.concatenate(pieces), np.cumsum([0, *map(len, pieces)])[:-1]
    values, counts = np.concatenate(groups), np.empty((len(groups), 64), np.int64)
    for k in range(16):
        lanes = np.add.reduceat((values >> np.uint64(k)) & LANES, starts)
        counts[:, k::16] = np.add.reduceat(lanes.view("<u2").reshape(-1, 4).astype(np.int64), first)
    return np.packbits(counts * 2 > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) of every row of ``documents(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_fingerprints(texts_of(batch.column("text")), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def segment_counts(values: np.ndarray) -> np.ndarray:
    """Bits set in each two-bit segment, as 32 counts packed into one 64-bit word."""
    return (values & PAIRS) + ((values >> np.uint64(1)) & PAIRS)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of packed segment counts (each 0, 1 or 2)."""
    differ = a ^ b
    low, high = differ & PAIRS, (differ >> np.uint64(1)) & PAIRS
    return np.bitwise_count(low).astype(np.int64) + 2 * np.bitwise_count(high & ~low)


def _cell_masks(max_distance: int) -> list[np.uint64]:
    blocks = np.array_split(np.arange(32), max_distance + 3)
    return [np.uint64(sum(3 << (2 * int(axis)) for block in chosen for axis in block)) for chosen in combinations(blocks, 3)]


def _close(counts: np.ndarray, values: np.ndarray, i, j, most: int) -> np.ndarray:
    near = manhattan(counts[i], counts[j]) <= most
    return near & (np.bitwise_count(values[i] ^ values[j]) <= most)


def cell_links(cells: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all rows within ``max_distance`` bits inside each run of ``cells``.

    Short runs are compared pair by pair.  In a long run a search starts at one row, takes
    every row within reach out of the run and goes on from those, so a dense run costs little
    and gives one link a row instead of all its pairs.
    """
    starts, ends = run_bounds(cells)
    counts, sizes = segment_counts(values), ends - starts
    left, right = [], []
    end_of = np.repeat(np.where(sizes <= SMALL_RUN, ends, 0), sizes)
    rows, step = np.arange(len(cells)), 1
    while len(rows := rows[rows + step < end_of[rows]]):
        hit = rows[_close(counts, values, rows, rows + step, max_distance)]
        left.append(hit)
        right.append(hit + step)
        step += 1
    for start, end in zip(starts[sizes > SMALL_RUN], ends[sizes > SMALL_RUN]):
        rest = np.arange(start, end)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                row = reached.pop()
                near = _close(counts, values, row, rest, max_distance)
                if near.any():
                    hit, rest = rest[near], rest[~near]
                    left.append(np.full(len(hit), row))
                    right.append(hit)
                    reached.extend(hit)
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in ``max_distance`` bits or fewer;
    ``component_id`` is the smallest doc_id reachable over links.  Equal fingerprints are
    merged before any comparison, so copies cost one row however many there are.  A task
    holds the distinct fingerprints of one grid cell at a time (24 bytes each).

    Null or blank texts have fingerprint zero and are linked like any other.  A null doc_id
    gets no component and links nothing.  Repeated rows are returned as often as they occur.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = rows.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    masks = _cell_masks(max_distance)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = segment_counts(numbers(batch.column("fingerprint")).view(np.uint64))
            for k, mask in enumerate(masks):
                cell = ((counts & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], ["cell", *batch.schema.names])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, "cell"):
            values, ids = numbers(run.column("fingerprint")).view(np.uint64), numbers(run.column("first_id"))
            a, b = cell_links(numbers(run.column("cell")), values, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    cells = distinct.mapInArrow(deal, "cell long, fingerprint long, first_id long")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")
    components = connected_components(links)
    classes = distinct.join(components, distinct.first_id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return rows.join(classes, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``documents`` with one document of each group left, that of the smallest doc_id; same columns.

    Rows that share a doc_id stay or go together.
    """
    found = near_duplicates(documents, shingle_words, max_distance)
    dropped = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row.doc_id") == F.col("dropped"), "left_anti").select("row.*")
