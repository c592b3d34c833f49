"""From raw documents to token files: five operators in a row, each over what the last one kept.

``run`` applies the stages to ``<folder>/documents.parquet``.  Each result is written as
Parquet and read again by the next stage, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coldkeep.llm import decontaminate, mixing, simhash, token_files, toxicity
from coldkeep.session import run_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.take_mix(docs, weights=(5, 2, 1), most_copies=3)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left into token files; one row per document, read back from them."""
    out = run_folder(spark, "tokens")
    token_files.write_token_files(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_documents(spark, out)


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns what the last one returns."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{out}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{out}/{number}")
    return docs
