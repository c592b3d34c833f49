"""Token ids as Arrow files of equal-length sequences.

A shard holds the ids of a range of documents, end to end, cut into sequences of one
length.  Two Arrow IPC files make up a shard:

* ``<shard>.tokens.arrow``: record batches with ``ids`` (fixed-size list of uint16, or
  uint32 for vocabularies beyond 65,536 ids) and ``mask`` (fixed-size list of booleans, one
  bit each: true for a token, false for padding behind the last one).
  Every batch but the last has the same number of sequences, so sequence ``i`` is row
  ``i % n`` of batch ``i // n`` and is read from the mapped file without a copy.
* ``<shard>.documents.arrow``: ``doc_id`` and ``n_tokens`` in the order of the ids.

``manifest`` beside them is a Parquet table with one row per shard.  It lists the files of
finished tasks only; what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldkeep.llm.common import numbers

# White space as the byte-level split pattern of the tokenizers knows it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white space before it; letters end before the mark that closes a word.
PIECE = re.compile(f"[{SPACE}]*(?:[^\\W\\d_]+(?=[.,;:!?])|[^{SPACE}]+)|[{SPACE}]+")
SPACES_IN_A_ROW = re.compile(r" (?:\s|$)")
CACHED_PIECES = 800_000
LONG_PIECE = 64
WORDS_AT_ONCE = 100
SPACE_IN_TOKENS = "\u0120"  # how byte-level vocabularies write a space
BATCH_SEQUENCES = 256
MANIFEST = "part int, tokens_file string, documents_file string, n_documents long, n_tokens long"


class TextEncoder:
    """Encodes whole texts with a byte-level BPE file of the ``tokenizers`` library.

    Such tokenizers never merge across the end of a word, so each piece is encoded once and
    looked up afterwards.  A piece is a word with the single space before it.  Texts with other
    runs of white space around a space are cut by ``PIECE``, which keeps such runs whole.
    Special tokens written out in a text get their own ids, as in a plain call.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids whose text starts with a space
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE_IN_TOKENS)]] = True
        self.known: dict[str, bytes] = {}  # by piece
        self.spaced: dict[str, bytes] = {}  # by word, for a space and the word

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if not text or SPACES_IN_A_ROW.search(text):
            return self._look_up(self.known, PIECE.findall(text or ""), self._encode_pieces)
        first, *words = text.split(" ")
        return self._look_up(self.known, [first] if first else [], self._encode_pieces) + self._look_up(self.spaced, words, self._encode_words)

    def _look_up(self, known: dict[str, bytes], pieces: list[str], encode: Callable[[list[str]], Iterable[bytes]]) -> bytes:
        missing = list(set(pieces).difference(known))
        if missing:
            if len(known) > CACHED_PIECES:
                known.clear()
                missing = list(set(pieces))
            known.update(zip(missing, encode(missing), strict=True))
        ids = b"".join(map(known.__getitem__, pieces))
        for piece in missing:
            if len(piece) > LONG_PIECE:
                del known[piece]
        return ids

    def _encode_pieces(self, pieces: list[str]) -> Iterable[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Each word with a space before it; many are encoded as one text, which is cut at the ids that start with a space."""
        texts = [" " + " ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        ids = np.concatenate([np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) != len(words):  # a token of the vocabulary's own took the space before it
            return self._encode_pieces([" " + w for w in words])
        data, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [data[i:j] for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder that all tasks of one Python worker share, with the words it knows by then."""
    return TextEncoder(tokenizer_file)


class _ShardWriter:
    def __init__(self, store: fs.FileSystem, name: str, length: int, ids: pa.DataType):
        self.length, self.step = length, length * BATCH_SEQUENCES * 4
        self.tokens_file, self.documents_file = f"{name}.tokens.arrow", f"{name}.documents.arrow"
        self.schema = pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.index = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        self.streams = [store.open_output_stream(f) for f in (self.tokens_file, self.documents_file)]
        self.tokens, self.documents = pa.ipc.new_file(self.streams[0], self.schema), pa.ipc.new_file(self.streams[1], self.index)
        self.held, self.n_documents, self.n_tokens = bytearray(), 0, 0

    def add(self, doc_ids: pa.Array, encoded: Iterator[bytes]) -> None:
        sizes = []
        for ids in encoded:
            self.held += ids
            sizes.append(len(ids) // 4)
            while len(self.held) >= self.step:
                self._sequences(bytes(self.held[: self.step]))
                del self.held[: self.step]
        self.documents.write_batch(pa.RecordBatch.from_arrays([doc_ids, pa.array(sizes, pa.int64())], schema=self.index))
        self.n_documents += len(sizes)
        self.n_tokens += sum(sizes)

    def _sequences(self, held: bytes) -> None:
        ids = np.frombuffer(held, "<u4").astype(self.schema.field("ids").type.value_type.to_pandas_dtype())
        padding = -len(ids) % self.length
        mask = np.repeat([True, False], [len(ids), padding])
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (np.pad(ids, (0, padding)), mask)]
        self.tokens.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._sequences(bytes(self.held))
        for part in (self.tokens, self.documents, *self.streams):
            part.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``documents(doc_id, text)`` into shards under ``folder``; returns the manifest.

    Documents are range-partitioned and sorted by doc_id, null first; ``end_id`` follows
    each one.  Shards are numbered in that order.  Null and empty texts are the end id
    alone.  Repeated rows are all written.  An empty table gives an empty manifest.
    A task holds one batch of rows and one batch of sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, end = TaskContext.get(), None, np.array([end_id], "<u4").tobytes()
        encoder = text_encoder(tokenizer_file)
        ids = pa.uint16() if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 65_536 else pa.uint32()
        for batch in batches:
            if batch.num_rows:
                if writer is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    writer = _ShardWriter(store, f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}", sequence_length, ids)
                writer.add(batch.column("doc_id"), (encoder.encode(t.as_py()) + end for t in batch.column("text")))
        if writer is not None:
            writer.close()
            row = [task.partitionId(), writer.tokens_file, writer.documents_file, writer.n_documents, writer.n_tokens]
            kinds = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["part", "tokens_file", "documents_file", "n_documents", "n_tokens"])

    spark = documents.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class TokenShard:
    """The sequences of one shard by number; local files are mapped, and no id is copied."""

    def __init__(self, tokens_file: str, store: fs.FileSystem | None = None):
        local = store is None or isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(tokens_file) if local else store.open_input_file(tokens_file))
        self.batches = self.file.num_record_batches
        self.step = self.file.get_batch(0).num_rows if self.batches else 1

    def __len__(self) -> int:
        return (self.batches - 1) * self.step + self.file.get_batch(self.batches - 1).num_rows if self.batches else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids of sequence ``i`` and which of them are tokens, not padding."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.file.get_batch(i // self.step)
        ids, mask = (batch.column(name)[i % self.step].values for name in ("ids", "mask"))
        return ids.to_numpy(), mask


def document_tokens(store: fs.FileSystem, tokens_file: str, documents_file: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a shard with its ids, in order, from the mapped or opened files."""
    local = isinstance(store, fs.LocalFileSystem)
    tokens, index = (pa.ipc.open_file(pa.memory_map(f) if local else store.open_input_file(f)) for f in (tokens_file, documents_file))

    def sequences() -> Iterator[np.ndarray]:
        for k in range(tokens.num_record_batches):
            batch = tokens.get_batch(k)
            ids = numbers(batch.column("ids").flatten())
            yield ids[: batch.column("mask").flatten().true_count] if k == tokens.num_record_batches - 1 else ids

    ahead, at, current = sequences(), 0, np.zeros(0, np.uint32)
    for k in range(index.num_record_batches):
        batch = index.get_batch(k)
        for doc_id, n in zip(batch.column("doc_id").to_pylist(), batch.column("n_tokens").to_pylist()):
            parts = [current[at : at + n]]
            at, missing = at + n, n - len(parts[0])
            while missing:
                current = next(ahead)
                parts.append(current[:missing])
                at, missing = len(parts[-1]), missing - len(parts[-1])
            yield doc_id, np.concatenate(parts) if len(parts) > 1 else parts[0]


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files under ``folder``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of the ids as little-endian 32-bit integers."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.withColumn("start", before).repartition(max(1, manifest.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = None
        for shard in (row for batch in batches for row in batch.to_pylist()):
            store = store or fs.FileSystem.from_uri(folder)[0]
            rows, start = [], shard["start"]
            for doc_id, ids in document_tokens(store, shard["tokens_file"], shard["documents_file"]):
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4", copy=False))))
                start += len(ids)
                if len(rows) == 10_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    return shards.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])
