"""Phrases whose words keep company more often than chance, found in each language.

A phrase can only count if it occurs ``min_count`` times, and so can each of its parts.  Two
passes find those that do:

1. Word sequences are hashed and dealt to partitions by their hash.  Each partition keeps a
   Misra-Gries summary of the sequences it meets.  Its capacity exceeds the partition's mass
   divided by ``min_count``, so every frequent sequence survives; some rare ones do, too.
2. Each block of text is told which of its sequences survived and counts those exactly, word
   by word.  The same partitions add up the blocks' counts.

Texts are held as blocks of word numbers of one language, a few megabytes each.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldkeep.llm.common import numbers, run_bounds, stored, texts_of

BREAKS = b".,;:!?\n\x0b\x0c\r"  # a phrase never crosses one of these
BREAK = b"\xff"  # stands for them; no UTF-8 text holds this byte
PREPARED = bytes(0xFF if c in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
NO_LANGUAGE = "und"

BLOCK_BYTES = 8_000_000
BUCKET_MASS = 8_000_000  # word sequences that one summary takes
MERGED_AT_ONCE = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)

BLOCKS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("tokens", pa.binary()), ("words", pa.binary())])
COUNTS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
COUNTED = pa.schema([("bucket", pa.int32()), ("lang", pa.string()), ("phrases", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of ``batches(lang, text)`` as word numbers (0: a break), a block for each language."""
    names, held, size = itertools.count(TaskContext.get().partitionId() << 32), {}, 0

    def blocks() -> pa.RecordBatch:
        rows = [
            (next(names), lang, sum(map(np.count_nonzero, parts)), np.concatenate(parts).tobytes(), b" ".join(list(known)[1:]))
            for lang, (known, parts) in held.items()
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)], schema=BLOCKS)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch.column("text"))):
            words = (text or b"").translate(PREPARED).replace(BREAK, b" \xff ").split()
            known, parts = held.setdefault(NO_LANGUAGE if lang is None else lang, ({BREAK: 0}, []))
            for word in words:
                if word not in known:
                    known[word] = len(known)
            parts.append(np.fromiter(map(known.__getitem__, [*words, BREAK]), np.int32, len(words) + 1))
            size += len(text or b"") + 1
            if size > BLOCK_BYTES:
                yield blocks()
                held, size = {}, 0
    if held:
        yield blocks()


def _block(row: dict) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Word numbers, the hash of each word in this language, and the words."""
    words = [BREAK, *row["words"].split()]
    seed = xxhash.xxh32_intdigest(row["lang"].encode())
    return np.frombuffer(row["tokens"], np.int32), np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words)), words


def _sequences(tokens: np.ndarray, hashes: np.ndarray, longest: int, shift: int) -> Iterator[np.ndarray]:
    """Shortened hashes of all sequences of up to ``longest`` words between breaks."""
    starts = np.flatnonzero(tokens)
    value = hashes[tokens[starts]]
    for n in range(1, longest + 1):
        yield value >> np.uint64(shift)
        goes_on = tokens[starts + n] != 0  # the last token is a break, so none starts too late
        starts, value = starts[goes_on], value[goes_on]
        value = _grown(value, hashes[tokens[starts + n]])


def _grown(value: np.ndarray, word: np.ndarray) -> np.ndarray:
    value = (value ^ (word >> np.uint64(29))) * MIX + word
    return value ^ (value >> np.uint64(32))


def block_counts(batches: Iterator[pa.RecordBatch], longest: int, buckets_log2: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """Counts of each block's sequences, a row for each partition of hashes; counts stop at ``min_count``."""
    small = np.uint8 if min_count <= 255 else np.uint32
    for row in (r for b in batches for r in b.to_pylist()):
        tokens, hashes, _ = _block(row)
        keys = np.sort(np.concatenate(list(_sequences(tokens, hashes, longest, 32 - buckets_log2))))
        starts, ends = run_bounds(keys)
        keys, counts = keys[starts], np.minimum(ends - starts, min_count).astype(small)
        bucket = (keys >> np.uint64(32)).astype(np.int32)
        cuts = list(zip(*run_bounds(bucket)))
        rest = keys.astype(np.uint32)
        columns = [[bucket[i] for i, _ in cuts], [row["block"]] * len(cuts), [rest[i:j].tobytes() for i, j in cuts], [counts[i:j].tobytes() for i, j in cuts]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COUNTS)], schema=COUNTS)


class Summary:
    """A Misra-Gries summary: what occurs more than mass / ``capacity`` times is always in it.

    Merging adds the counts of equal keys.  If more keys than ``capacity`` are left, all lose
    as much as the largest one beyond it has, and those with nothing left go.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of below 2**32 each."""
        both = np.sort(np.concatenate([self.keys, keys]).astype(np.uint64) << np.uint64(32) | np.concatenate([self.counts, counts]).astype(np.uint64))
        keys = (both >> np.uint64(32)).astype(np.uint32)
        starts, _ = run_bounds(keys)
        self.keys = keys[starts]
        self.counts = np.add.reduceat((both & LOW).astype(np.int64), starts) if len(starts) else self.counts
        if (beyond := len(self.keys) - self.capacity) > 0:
            cut = np.partition(self.counts, beyond - 1)[beyond - 1]
            self.lost += int(cut)
            self.counts -= cut
            left = self.counts > 0
            self.keys, self.counts = self.keys[left], self.counts[left]

    def at_least(self, count: int) -> np.ndarray:
        """Keys, in order, that may have occurred ``count`` times."""
        return self.keys[self.counts + self.lost >= count]


def _survivors(rows: pa.Table, min_count: int) -> pa.Table:
    """Summarize one partition of hashes, and tell each block which of its sequences survived."""
    small = np.uint8 if min_count <= 255 else np.uint32
    keys = [np.frombuffer(k, np.uint32) for k in rows["keys"].to_pylist()]
    counts = [np.frombuffer(c, small) for c in rows["counts"].to_pylist()]
    summary = Summary(sum(int(c.sum(dtype=np.int64)) for c in counts) // min_count + 1)
    first, held = 0, 0
    for last, own in enumerate(keys, 1):
        held += len(own)
        if held > MERGED_AT_ONCE or last == len(keys):
            summary.merge(np.concatenate(keys[first:last]), np.concatenate(counts[first:last]))
            first, held = last, 0
    frequent = summary.at_least(min_count)
    bucket = np.uint64(rows["bucket"][0].as_py() << 32) if len(keys) else np.uint64(0)
    kept = [own[_among(frequent, own)] for own in keys]
    return pa.table({"block": rows["block"], "kept": pa.array([(k.astype(np.uint64) | bucket).tobytes() for k in kept], pa.binary())})


def _among(values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Whether each asked value is one of ``values``, which are in order."""
    if not len(values):
        return np.zeros(len(asked), bool)
    return values[np.minimum(np.searchsorted(values, asked), len(values) - 1)] == asked


def _exact_counts(block: pa.Table, survivors: pa.Table, longest: int, shift: int) -> pa.Table:
    """Count the sequences that survived, word by word, in one block; a row for each partition of hashes."""
    if not block.num_rows or not survivors.num_rows:
        return COUNTED.empty_table()
    row = block.to_pylist()[0]
    tokens, hashes, words = _block(row)
    kept = np.sort(np.concatenate([np.frombuffer(k, np.uint64) for k in survivors["kept"].to_pylist()]))
    words, found = pa.array(words, pa.binary()), []
    starts = np.flatnonzero(tokens)
    value, name = hashes[tokens[starts]], tokens[starts].astype(np.int64)
    for n in range(1, longest + 1):
        stays = _among(kept, value >> np.uint64(shift))
        starts, value = starts[stays], value[stays]
        # A name is equal for equal words only: the place of the words before the last, and the last.
        _, first, name, count = np.unique(name[stays], return_index=True, return_inverse=True, return_counts=True)
        if not len(first):
            break
        parts = [words.take(pa.array(tokens[starts[first] + k])) for k in range(n)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())) if n > 1 else parts[0]
        found.append((value[first] >> np.uint64(shift + 32), phrase, count))
        goes_on = tokens[starts + n] != 0
        starts, value, name = starts[goes_on], value[goes_on], name[goes_on]
        last = tokens[starts + n]
        value, name = _grown(value, hashes[last]), name * len(words) + last
    if not found:
        return COUNTED.empty_table()
    bucket = np.concatenate([b for b, _, _ in found]).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    starts, ends = run_bounds(bucket[order])
    cuts = pa.array(np.append(starts, ends[-1]), pa.int32())
    phrase = pa.concat_arrays([p.cast(pa.string()) for _, p, _ in found]).take(pa.array(order))
    counts = pa.array(np.concatenate([c for _, _, c in found])[order])
    lists = [pa.ListArray.from_arrays(cuts, phrase), pa.ListArray.from_arrays(cuts, counts)]
    return pa.table([pa.array(bucket[order][starts]), pa.array([row["lang"]] * len(starts)), *lists], schema=COUNTED)


def _summed(rows: pa.Table, min_count: int) -> pa.Table:
    """Add up the exact counts of one partition of hashes; phrases below ``min_count`` go."""
    sizes = pc.list_value_length(rows["phrases"])
    langs = rows["lang"].combine_chunks().dictionary_encode()
    langs = langs.take(pa.array(np.repeat(np.arange(rows.num_rows), numbers(sizes))))
    flat = pa.table({"lang": langs.cast(pa.string()), "phrase": pc.list_flatten(rows["phrases"]), "n": pc.list_flatten(rows["counts"])})
    total = flat.group_by(["lang", "phrase"]).aggregate([("n", "sum")])
    total = total.filter(pc.greater_equal(total["n_sum"], min_count))
    size = pc.add(pc.count_substring(total["phrase"], " "), 1).cast(pa.int32())
    return pa.table([total["lang"], total["phrase"], size, total["n_sum"]], schema=PHRASES)


def frequent_phrases(documents: DataFrame, min_count: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All sequences of up to ``longest`` words with ``min_count`` or more occurrences in a language.

    Returns ``lang``, ``phrase``, ``size`` (words), ``n`` (occurrences, overlaps included), and
    the words of each language, ``lang``, ``n_words``.
    """
    spark = documents.sparkSession
    ddl = "block long, lang string, n_words long, tokens binary, words binary"
    blocks = stored(documents.select("lang", "text").mapInArrow(text_blocks, ddl), "phrase-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
    mass = (blocks.agg(F.sum("n_words")).first()[0] or 0) * longest
    buckets_log2 = max(2, (mass // BUCKET_MASS).bit_length())
    shift = 32 - buckets_log2
    counts = blocks.mapInArrow(lambda b: block_counts(b, longest, buckets_log2, min_count), "bucket int, block long, keys binary, counts binary")
    # Whole partitions are dealt out, so adaptive execution must not pack several into one task.
    survivors = counts.repartition(1 << buckets_log2, "bucket").groupBy("bucket").applyInArrow(lambda rows: _survivors(rows, min_count), "block long, kept binary")
    both = blocks.groupBy("block").cogroup(survivors.groupBy("block"))
    counted = both.applyInArrow(lambda block, own: _exact_counts(block, own, longest, shift), "bucket int, lang string, phrases array<string>, counts array<long>")
    frequent = counted.groupBy("bucket").applyInArrow(lambda rows: _summed(rows, min_count), "lang string, phrase string, size int, n long")
    return stored(frequent, "phrases"), totals


def rank_phrases(frequent: DataFrame, totals: DataFrame, top: int = 2_000, swallowed_percent: int = 100) -> DataFrame:
    """Score phrases by how much more often they occur than their parts would meet by chance.

    A phrase cut in two gives 1000 * a * n / (l * r), rounded down: ``a`` counts the phrase, ``l``
    and ``r`` its parts, ``n`` all words of the language.  The cut with the lowest score counts.
    Phrases go if a longer one holds them in ``swallowed_percent`` of their occurrences or more.
    """
    words = F.split("phrase", " ")
    phrases = frequent.filter("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals.withColumnRenamed("n_words", "n"), "lang")
    score = F.expr("(cast(a as decimal(19,0)) * cast(n as decimal(19,0)) * 1000BD) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.filter("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    longer = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(F.col("held"), F.lit(0)) * 100 < F.col("a") * swallowed_percent)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(documents: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2_000, swallowed_percent: int = 100) -> DataFrame:
    """The ``top`` collocations of each language of ``documents(lang, text)``.

    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score`` as ``rank_phrases`` gives
    them; equal scores go by count, then by the phrase's bytes.  Only A-Z are lower-cased;
    breaks are ``. , ; : ! ?`` and line ends.  Rows without a language count as ``und``.  Null
    and empty texts hold no words; repeated rows count each time; no rows give none.
    """
    return rank_phrases(*frequent_phrases(documents, min_count, longest), top, swallowed_percent)
