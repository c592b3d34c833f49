"""Lines that repeat across documents, removed by per-document keep bitmaps.

Line hashes are range-partitioned together with their document and sorted by hash,
document and position, so each partition streams over runs of equal lines.  A very common
line spreads over several partitions; only the runs at partition edges can be cut this way,
and their counts are summed afterwards.  Positions leave the stream, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.llm.common import numbers, run_bounds, stored, texts_of, whole_runs

CHUNK = 200_000
LINES = "high long, low long, document long, position int, n_lines int"
RUNS = f"{LINES}, first boolean, run_documents long, edge boolean"


def line_keys(text: bytes | None) -> list[bytes]:
    """Each line without ASCII white space at its ends and with A-Z lower-cased."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def _hash_lines(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """One row per line that is long enough: 128-bit hash, document, position, lines in the document."""
    names = [c.split()[0] for c in LINES.split(", ")]
    for batch in batches:
        digests, columns, held = [], [], 0
        for name, text in zip(numbers(batch.column("document")), texts_of(batch.column("text"))):
            keys = line_keys(text)
            at = [i for i, key in enumerate(keys) if len(key) >= min_length and (min_length < 2 or len(key.decode()) >= min_length)]
            digests.extend(xxhash.xxh3_128_digest(keys[i]) for i in at)
            columns.append((np.full(len(at), name), np.array(at, np.int32), np.full(len(at), len(keys), np.int32)))
            held += len(at)
            if held > CHUNK:
                yield _line_batch(digests, columns, names)
                digests, columns, held = [], [], 0
        if held:
            yield _line_batch(digests, columns, names)


def _line_batch(digests: list[bytes], columns: list[tuple], names: list[str]) -> pa.RecordBatch:
    halves = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (*halves.T.copy(), *map(np.concatenate, zip(*columns)))], names)


def _stream_runs(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Rows of runs found in enough documents, and all rows of a partition's first and last run.

    ``run_documents`` stands on a run's first row, so that sums over rows count it once.
    """
    tables, leading = whole_runs(batches, "high"), True
    table = next(tables, None)
    while table is not None:
        following = next(tables, None)
        high, low, document = (numbers(table.column(c)) for c in ("high", "low", "document"))
        fresh = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        starts = np.flatnonzero(fresh)
        sizes = np.diff(np.append(starts, len(high)))
        in_documents = np.add.reduceat((fresh | np.concatenate([[True], document[1:] != document[:-1]])).astype(np.int64), starts)
        edge = np.zeros(len(starts), bool)
        edge[0], edge[-1] = leading, edge[-1] or following is None or leading and len(starts) == 1
        kept = np.repeat(edge | (in_documents >= min_documents), sizes)
        added = [fresh, np.where(fresh, np.repeat(in_documents, sizes), 0), np.repeat(edge, sizes)]
        out = table.append_column("first", pa.array(added[0])).append_column("run_documents", pa.array(added[1])).append_column("edge", pa.array(added[2]))
        yield from out.filter(pa.array(kept)).combine_chunks().to_batches()
        table, leading = following, False


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in whole_runs(batches, "document"):
        names, position, n_lines = (numbers(run.column(c)) for c in ("document", "position", "n_lines"))
        starts, ends = run_bounds(names)
        keeps = []
        for start, end in zip(starts, ends):
            keep = np.ones(n_lines[start], bool)
            keep[position[start:end]] = False
            keeps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(names[starts]), pa.array(keeps, pa.binary())], ["document", "keep"])


def _named(documents: DataFrame) -> DataFrame:
    """Documents under a name made of id and text, so that repeated rows are one document."""
    return documents.select(F.xxhash64("doc_id", "text").alias("document"), "doc_id", "text")


def keep_bitmaps(documents: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """``document`` (hash of doc_id and text) and ``keep`` of each document that loses lines.

    ``keep`` has one bit a line, lowest bit first, compressed with zlib.  A line goes if its
    key has ``min_length`` code points or more and occurs in ``min_documents`` documents or
    more; ``keep_first`` spares the first occurrence.
    """
    lines = _named(documents).mapInArrow(lambda b: _hash_lines(b, min_length), LINES)
    ordered = lines.repartitionByRange("high", "low", "document").sortWithinPartitions("high", "low", "document", "position")
    runs = stored(ordered.mapInArrow(lambda b: _stream_runs(b, min_documents), RUNS), "line-runs")
    # At most two runs a partition are at an edge, so this table is as small as the partition count.
    cut = runs.filter("edge").groupBy("high", "low").agg(
        F.sum("run_documents").alias("documents"), F.min(F.struct("document", "position")).alias("start")
    )
    cut = F.broadcast(cut.filter(F.col("documents") >= min_documents))
    whole = runs.filter("not edge").select("document", "position", "n_lines", "first")
    parts = runs.filter("edge").join(cut, ["high", "low"]).select(
        "document", "position", "n_lines", (F.struct("document", "position") == F.col("start")).alias("first")
    )
    dropped = whole.unionByName(parts)
    if keep_first:
        dropped = dropped.filter("not first")
    dropped = dropped.drop("first").repartition("document").sortWithinPartitions("document")
    return dropped.mapInArrow(_bitmaps, "document long, keep binary")


def drop_repeated_lines(documents: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every document.

    Lines are split at line feeds; what stays is joined by them.  A null or empty text is one
    empty line.  Rows with the same doc_id and text count as one document and lose the same
    lines.  A document without lines left has an empty text.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keep in zip(texts_of(batch.column("text")), batch.column("keep").to_pylist()):
                lines = (text or b"").split(b"\n")
                n_lines.append(len(lines))
                if keep:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
                    lines = [line for line, bit in zip(lines, bits) if bit]
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append(b"\n".join(lines))
            columns = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_lines", "n_dropped", "text"])

    bitmaps = keep_bitmaps(documents, min_documents, min_length, keep_first)
    joined = _named(documents).join(bitmaps, "document", "left").select(F.col("doc_id").cast("long"), "text", "keep")
    return joined.mapInArrow(apply, "doc_id long, n_lines long, n_dropped long, text string")
