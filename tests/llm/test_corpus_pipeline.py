"""The stages in a row over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_every_stage_hands_documents_on(spark):
    folder = f"{data_dir()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.run(spark, folder).count() > 0
