"""The text operators over a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldkeep.llm import decontaminate, line_dedup, mixing, personal, phrases, search, secrets, simhash, suffix_tree, token_files, toxicity, url_rules, vectors
from coldkeep.session import run_folder

URL_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def token_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents into Arrow token files; per document, where its ids lie and their checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = run_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer_file)
    return token_files.read_token_documents(spark, out)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Suffix-tree and word-count scores of every document; a tenth of them is held out of training."""
    return suffix_tree.score_texts(_table(spark, folder, "documents"), lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides each page's url, and how."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses because ten or more documents have them, and a hash of the rest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), min_documents=10, min_length=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts a kind, the spans, and a hash of the patterns' own spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *map(_count, ("assign", "access", "hex")), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, whole or with replaced words."""
    return decontaminate.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), min_cosine=0.9)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, by weights 5, 2 and 1."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), most_copies=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language, of those that occur 100 times."""
    return phrases.collocations(_table(spark, folder, "documents"), min_count=100, longest=5, top=2_000)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts a kind, the spans, and a hash of the patterns' own spans."""
    found = personal.find_personal_data(_table(spark, folder, "documents"), personal.examples(spark))
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    counts = [_count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(search.build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), top=20)
