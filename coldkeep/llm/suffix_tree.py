"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are word sequences that occur often and whose next word is distributed
unlike that of the sequence one word shorter.  Each word of a text is scored by the longest
state that ends the text before it; words a state has not seen are left to its shorter one.

A state, and a next word in it, must occur ``min_count`` times, so the tree grows with the
corpus.  Sequences are counted in ranges of their hashes, and the tree is a stored table;
each block of texts is joined with its own part of it, as with its word counts.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldkeep.llm.common import discard, lower_words, run_bounds, stored, texts_of

BLOCK_BYTES = 10_000_000
SCORED_TOKENS = 300_000
BUCKET_TOKENS = 500_000  # tokens for each range of hashes that is counted at once
END = np.uint64(0)  # the token after each text; also what precedes its first word
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCKS = "block long, doc_ids array<long>, known_ids array<boolean>, held_out array<boolean>, sizes array<int>, tokens binary, words binary"
PACKED = "bucket int, block long, entries binary, n binary, names binary"
FREQUENT = "bucket int, block long, entries binary, n binary, named binary"
TOTALS = "bucket int, block long, entries binary, n binary, tokens long, words long"
FOUND = "block long, entries binary, log_chance binary, back_off binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("entries", pa.binary()), ("n", pa.binary()), ("names", pa.binary())])


def mix(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a context grown by a word."""
    value = (context ^ (word >> np.uint64(29))) * MIX + word
    return value ^ (value >> np.uint64(32))


@dataclass
class Tree:
    """The states a block of texts meets, and the next words they have seen, each by hash in order."""

    states: np.ndarray
    back_off: np.ndarray  # log10 factor for words left to the shorter state
    entries: np.ndarray  # hashes of state and next word
    log_chance: np.ndarray

    def step(self, state: np.ndarray, word: np.ndarray, below: np.ndarray) -> np.ndarray:
        """log10 chance of ``word`` in ``state``, given its chance in the shorter one."""
        at, seen = _find(self.entries, mix(state, word))
        return np.where(seen, self.log_chance[at] if len(self.entries) else 0.0, below + self.back_off[_find(self.states, state)[0]])


def _find(sorted_values: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_values):
        return np.zeros(len(asked), int), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(sorted_values, asked), len(sorted_values) - 1)
    return at, sorted_values[at] == asked


def contexts(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``depth`` words before each position, oldest first, and whether they lie in one text."""
    padded = np.concatenate([np.full(depth, END), words[:-1]])
    value, inside = padded[: len(words)], np.ones(len(words), bool)
    for k in range(1, depth):
        newer = padded[k : k + len(words)]
        value, inside = mix(value, newer), inside & (newer != END)
    return value, inside


def _encode(batches: Iterator[pa.RecordBatch], held_out: Callable[[int | None], bool]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of word numbers, each block with the hashes of its words.

    Blocks are named by task and place in it, so equal texts in two tasks stay two blocks.
    """
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    names = [part.split()[0] for part in BLOCKS.split(", ")]

    def block(ids, tokens, numbers_of):
        hashes = np.array([END, *(xxhash.xxh64_intdigest(w) | 1 for w in itertools.islice(numbers_of, 1, None))], np.uint64)
        row = [next(keys), [i or 0 for i in ids], [i is not None for i in ids], [held_out(i) for i in ids], [len(t) // 4 for t in tokens], b"".join(tokens), hashes.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    def no_words():
        return defaultdict(itertools.count(1).__next__, {b"": 0})  # each new word gets the next number

    keys = itertools.count(TaskContext.get().partitionId() << 32)
    ids, tokens, size, known = [], [], 0, no_words()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text"))):
            words = lower_words(text)
            ids.append(doc_id)
            tokens.append(np.fromiter(map(known.__getitem__, [*words, b""]), np.int32, len(words) + 1).tobytes())
            size += len(text or b"") + 1
            if size > BLOCK_BYTES:
                yield block(ids, tokens, known)
                ids, tokens, size, known = [], [], 0, no_words()
    if ids:
        yield block(ids, tokens, known)


def _training_words(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, whether each counts for training, and the block's word hashes."""
    counted = np.repeat(~np.array(row["held_out"], bool), row["sizes"])
    return np.frombuffer(row["tokens"], np.int32), counted, np.frombuffer(row["words"], np.uint64)


def _word_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        tokens, counted, words = _training_words(row)
        n, order = np.bincount(tokens[counted], minlength=len(words)), np.argsort(words)
        yield pa.RecordBatch.from_pydict(_packed(row["block"], words[order], n[order], buckets), PACKED_ARROW)


def _word_totals(rows: pd.DataFrame, min_count: int) -> pd.DataFrame:
    """Add up one range of words: first its frequent words and how many tokens and words it has
    in all, then for each block the totals it can't know from its own counts or may find in the tree."""
    entries, counts = ([np.frombuffer(x, kind) for x in rows[c]] for c, kind in (("entries", np.uint64), ("n", np.int64)))
    words, which = np.unique(np.concatenate(entries), return_inverse=True)
    total = np.bincount(which, np.concatenate(counts), len(words)).astype(np.int64)
    frequent, bucket = total >= min_count, rows["bucket"].iloc[0]
    found, start = [(bucket, -1, words[frequent].tobytes(), total[frequent].tobytes(), total.sum(), (total > 0).sum())], 0
    for block, own, n in zip(rows["block"], entries, counts):
        of_all = total[which[start : start + len(own)]]
        start += len(own)
        told = (of_all != n) | (of_all >= min_count)
        found.append((bucket, block, own[told].tobytes(), of_all[told].tobytes(), 0, 0))
    return pd.DataFrame(found, columns=["bucket", "block", "entries", "n", "tokens", "words"])


def _unpacked_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row[c], np.int64)) for c in ("entries", "n")], ["word", "total"])


def _packed(block: int, entries: np.ndarray, n: np.ndarray, buckets: int) -> dict[str, list]:
    """Counts of one block in order of their hashes, cut into a row for each range of hashes."""
    bucket = (entries >> np.uint64(40)).astype(np.int64) * buckets >> 24
    bounds = list(zip(*run_bounds(bucket)))
    return {
        "bucket": [int(bucket[i]) for i, _ in bounds], "block": [block] * len(bounds), "entries": [entries[i:j].tobytes() for i, j in bounds],
        "n": [n[i:j].astype(np.int64).tobytes() for i, j in bounds], "names": [b""] * len(bounds),
    }


def _count(row: dict, sequence: np.ndarray, counted: np.ndarray, depth: int, at: np.ndarray, buckets: int) -> dict[str, list]:
    """Training counts of the words at ``at`` behind their ``depth`` last ones; texts held out ask with a count of 0."""
    context, inside = contexts(sequence, depth)
    at = at[inside[at]]
    entries, which = np.unique(mix(context[at], sequence[at]), return_inverse=True)
    return _packed(row["block"], entries, np.bincount(which, counted[at], len(entries)), buckets)


def _first_counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        tokens, counted, words = _training_words(row)
        yield pa.RecordBatch.from_pydict(_count(row, words[tokens], counted, 1, np.arange(len(tokens)), buckets), PACKED_ARROW)


def _longer_counts(block: pd.DataFrame, kept: pd.DataFrame, depth: int, max_depth: int, buckets: int) -> pd.DataFrame:
    """Name the frequent sequences of ``depth`` + 1 words this block stands for, and count those one word longer.

    A sequence can only be frequent if it is so without its first and without its last word.
    """
    if block.empty:
        return pd.DataFrame(_packed(0, np.zeros(0, np.uint64), np.zeros(0), buckets))
    row = block.iloc[0]
    tokens, counted, words = _training_words(row)
    sequence = words[tokens]
    context, inside = contexts(sequence, depth)
    entry = mix(context, sequence)
    frequent, n, named = (np.frombuffer(b"".join(kept[c]), kind) for c, kind in (("entries", np.uint64), ("n", np.int64), ("named", bool)))
    order = np.argsort(frequent)
    frequent, n, named = frequent[order], n[order], named[order]
    place, alive = _find(frequent, entry)
    alive &= inside
    at = np.flatnonzero(alive)
    at = at[named[place[at]]] if len(frequent) else at
    at = at[np.unique(entry[at], return_index=True)[1]]
    shorter = mix(contexts(sequence, depth - 1)[0][at], sequence[at]) if depth > 1 else sequence[at]
    names = np.stack([entry[at], context[at], shorter, n[place[at]].astype(np.uint64)]) if len(at) else np.zeros((4, 0), np.uint64)
    found = {"bucket": [-1], "block": [row["block"]], "entries": [b""], "n": [b""], "names": [names.tobytes()]}
    if depth < max_depth:
        longer = _count(row, sequence, counted, depth + 1, np.flatnonzero(alive[1:] & alive[:-1]) + 1, buckets)
        found = {c: found[c] + longer[c] for c in found}
    return pd.DataFrame(found)


def _frequent(rows: pd.DataFrame, min_count: int) -> pd.DataFrame:
    """Add up one range of hashes; tell each block which of its entries are frequent, and one block of each to name it."""
    entries = [np.frombuffer(e, np.uint64) for e in rows["entries"]]
    every = np.concatenate(entries)
    _, first, which = np.unique(every, return_index=True, return_inverse=True)
    total = np.bincount(which, np.concatenate([np.frombuffer(n, np.int64) for n in rows["n"]])).astype(np.int64)[which]
    named = np.zeros(len(every), bool)
    named[first] = True
    found, start = [], 0
    for block, own in zip(rows["block"], entries):
        part = slice(start, start := start + len(own))
        keep = total[part] >= min_count
        if keep.any():
            found.append((rows["bucket"].iloc[0], block, own[keep].tobytes(), total[part][keep].tobytes(), named[part][keep].tobytes()))
    return pd.DataFrame(found, columns=["bucket", "block", "entries", "n", "named"])


def _unpacked_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names in (n for b in batches for n in b.column("names").to_pylist()):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.frombuffer(names, np.int64).reshape(4, -1)], ["entry", "state", "shorter", "n"])


def _look_up(asked: pa.Table, tree: pa.Table) -> pa.Table:
    """What the tree holds in one range of hashes of those that each block asks for."""
    gram = tree["gram"].to_numpy().view(np.uint64)
    order = np.argsort(gram)
    gram, values, found = gram[order], [tree[c].to_numpy()[order] for c in ("log_chance", "back_off")], []
    for block, entries in zip(asked["block"].to_pylist(), asked["entries"].to_pylist()):
        own = np.frombuffer(entries, np.uint64)
        at, seen = _find(gram, own)
        if seen.any():
            found.append((block, own[seen].tobytes(), *(v[at[seen]].astype(np.float32).tobytes() for v in values)))
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*found)) or [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[part.split()[0] for part in FOUND.split(", ")])


def frequent_sequences(blocks: DataFrame, buckets: int, min_count: int, max_depth: int) -> tuple[list[DataFrame], list[DataFrame], list[DataFrame]]:
    """Word sequences seen ``min_count`` times in training, for each context length, and the blocks that hold them.

    The stored tables behind the first come last; both are to be discarded after use.

    Each has its hash ``entry``, that of its context (``state``) and of itself without the
    oldest word (``shorter``), and its count ``n``.
    """
    counts, levels, counted, found = blocks.mapInArrow(lambda b: _first_counts(b, buckets), PACKED), [], [], []
    for depth in range(1, max_depth + 1):
        ranges = counts.filter("bucket >= 0").select("bucket", "block", "entries", "n").groupBy("bucket")
        kept = stored(ranges.applyInPandas(lambda rows: _frequent(rows, min_count), FREQUENT), "frequent")
        slim = blocks.select("block", "held_out", "sizes", "tokens", "words")
        both = slim.groupBy("block").cogroup(kept.groupBy("block"))
        counts = stored(both.applyInPandas(lambda block, own: _longer_counts(block, own, depth, max_depth, buckets), PACKED), "counts")
        counted.append(counts)
        found.append(kept)
        levels.append(counts.filter("bucket < 0").select("names").mapInArrow(_unpacked_names, "entry long, state long, shorter long, n long"))
    return levels, found, counted


def grow_tree(levels: list[DataFrame], vocabulary: DataFrame, total: int, distinct: int, min_divergence: float) -> DataFrame:
    """``gram``, ``log_chance`` of its last word behind the others, ``back_off`` of the sequence as a state.

    A context stays if the Kullback-Leibler divergence of its next word from that of the
    shorter context is ``min_divergence`` nats or more, or if a longer one that stays needs it.
    """
    below = vocabulary.select(F.col("word").alias("shorter"), ((F.col("total") + 0.1) / (total + 0.1 * (distinct + 1))).alias("below"))
    occurrences = vocabulary.select(F.col("word").alias("state"), F.col("total").alias("occurrences"))
    entries, states = [], []
    for level in levels:
        entry = stored(level.join(occurrences, "state").join(below, "shorter").withColumn("chance", F.col("n") / (F.col("occurrences") + 1)), "entries")
        sums = entry.groupBy("state").agg(
            F.sum("chance").alias("seen"), F.sum("below").alias("seen_below"), F.sum(F.col("chance") * F.log(F.col("chance") / F.col("below"))).alias("gain")
        )
        rest, share = 1 - F.col("seen"), (1 - F.col("seen")) / F.greatest(1 - F.col("seen_below"), F.lit(1e-9))
        states.append(sums.select("state", F.log10(share).alias("back_off"), (F.col("gain") + rest * F.log(share)).alias("gain")))
        entries.append(entry)
        below = entry.select(F.col("entry").alias("shorter"), F.col("chance").alias("below"))
        occurrences = entry.select(F.col("entry").alias("state"), F.col("n").alias("occurrences"))
    needed, rows, stay_states = None, [], []
    for depth in range(len(levels) - 1, -1, -1):
        stay = F.col("gain") >= min_divergence
        level = states[depth]
        if needed is not None:
            level, stay = level.join(needed, "state", "left"), stay | F.col("needed").isNotNull()
        level = stored(level.filter(stay).select("state", "back_off"), "states")
        stay_states.append(level)
        chances = entries[depth].join(level, "state", "left_semi").select(F.col("entry").alias("gram"), F.log10("chance").alias("log_chance"), F.lit(None).cast("double").alias("back_off"))
        rows += [chances, level.select(F.col("state").alias("gram"), F.lit(None).cast("double").alias("log_chance"), "back_off")]
        if depth:
            needed = entries[depth - 1].join(level.select(F.col("state").alias("entry")), "entry").select(F.col("shorter").alias("state"), F.lit(True).alias("needed")).distinct()
    tree = stored(reduce(DataFrame.unionByName, rows).groupBy("gram").agg(*[F.max(c).cast("float").alias(c) for c in ("log_chance", "back_off")]), "tree")
    discard(*entries, *stay_states)
    return tree


def word_chances(words: np.ndarray, base: np.ndarray, tree: Tree, max_depth: int) -> np.ndarray:
    """log10 chance of each word of a sequence in the longest state before it."""
    chance, at = base.copy(), np.arange(len(words))
    for depth in range(1, max_depth + 1):
        context, inside = contexts(words, depth)
        at = at[inside[at]]
        at = at[_find(tree.states, context[at])[1]]
        if not len(at):
            break
        chance[at] = tree.step(context[at], words[at], chance[at])
    return chance


SCORING_TURNS = 4  # blocks are shuffled and scored a quarter at a time, which bounds the shuffle files on disk
KNOWN = {"words": np.uint64, "totals": np.int64, "entries": np.uint64, "log_chance": np.float32, "back_off": np.float32}  # by block
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(documents: DataFrame, held_out: Callable[[int | None], bool], min_count: int = 10, max_depth: int = 3, min_divergence: float = 0.02) -> DataFrame:
    """Score every row of ``documents(doc_id, text)`` with a model of those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10, by word counts alone) and ``score``
    (log10, by the suffix tree).  Words are compared by 64-bit hashes.  Null and empty texts
    are the end token alone; repeated rows count each time; with nothing to train on, all
    words are equally unknown.
    """
    encoded = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _encode(b, held_out), BLOCKS)
    blocks = stored(encoded, "text-blocks")
    buckets = 1 + (blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0) // BUCKET_TOKENS
    words = blocks.select("block", "held_out", "sizes", "tokens", "words").mapInArrow(lambda b: _word_counts(b, buckets), PACKED)
    totals = stored(words.drop("names").groupBy("bucket").applyInPandas(lambda rows: _word_totals(rows, min_count), TOTALS), "word-totals")
    total, distinct = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words")]).first()
    vocabulary = totals.filter("block < 0").select("entries", "n").mapInArrow(_unpacked_totals, "word long, total long")
    levels, found, counted = frequent_sequences(blocks, buckets, min_count, max_depth)
    tree = grow_tree(levels, vocabulary, total, distinct, min_divergence)
    discard(*counted)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        sizes, (tokens, counted, hashes) = np.asarray(row["sizes"], np.int64), _training_words(row)
        seen = np.bincount(tokens[counted], minlength=len(hashes))
        packed = {c: np.frombuffer(b"".join(known[c].to_pylist()), kind) for c, kind in KNOWN.items()}
        order = np.argsort(packed["words"])
        at, told = _find(packed["words"][order], hashes)
        seen[told] = packed["totals"][order][at[told]]
        own = []
        for column in ("back_off", "log_chance"):
            given = np.flatnonzero(~np.isnan(packed[column]))
            names, first = np.unique(packed["entries"][given], return_index=True)
            own += [names, packed[column][given[first]]]
        by_word = np.log10((seen + 0.1) / (total + 0.1 * (distinct + 1)))
        ends = np.cumsum(sizes)
        starts, scores = ends - sizes, []
        for i, j in zip(*run_bounds(ends // SCORED_TOKENS)):  # whole texts at a time, to bound memory
            part = tokens[starts[i] : ends[j - 1]]
            base = by_word[part]
            chance = word_chances(hashes[part], base, Tree(*own), max_depth)
            known_words = (seen[part] > 0).astype(np.int64)
            scores.append([np.add.reduceat(x, starts[i:j] - starts[i]) for x in (known_words, base, chance)])
        n_known, base_score, score = (np.concatenate(x) for x in zip(*scores))
        doc_ids = pa.array(np.array(row["doc_ids"], np.int64), mask=~np.array(row["known_ids"], bool))
        columns = [doc_ids, np.array(row["held_out"], bool), sizes, n_known, np.full(len(sizes), total), base_score, score]
        return pa.table(columns, names=[part.split()[0] for part in SCORES.split(", ")])

    told, none = totals.filter("block >= 0"), F.lit(bytearray())
    asked = reduce(DataFrame.unionByName, [t.select("bucket", "block", "entries") for t in (told, *found)])
    ranges = tree.withColumn("bucket", F.shiftright(F.shiftrightunsigned("gram", 40) * buckets, 24).cast("int"))
    in_tree = stored(asked.groupBy("bucket").cogroup(ranges.groupBy("bucket")).applyInArrow(_look_up, FOUND), "known-sequences")
    discard(tree, *found)
    told = told.select("block", F.col("entries").alias("words"), F.col("n").alias("totals"), *[none.alias(c) for c in ("entries", "log_chance", "back_off")])
    known = told.unionByName(in_tree.withColumns({"words": none, "totals": none}))
    scores = []
    for turn in range(SCORING_TURNS):
        now = F.pmod(F.xxhash64("block"), F.lit(SCORING_TURNS)) == turn
        scored = blocks.filter(now).groupBy("block").cogroup(known.filter(now).groupBy("block")).applyInArrow(score, SCORES)
        scores.append(stored(scored, "text-scores"))
    discard(blocks, totals, in_tree)
    return reduce(DataFrame.unionByName, scores)
