"""The corpus pipeline from raw documents to token files."""

import os

import pytest

import corpus_pipeline
from storelens.llm.tables import written
from tests.llm.rows import odd_documents, with_clashing_columns

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_each_stage_keeps_the_columns_and_removes_what_it_finds(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf_small), name)
        if name != "token_files":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    raw, clean, single, unleaked, mixed, tokens = counts
    assert raw > clean > single > unleaked > 0.6 * raw
    assert mixed == tokens > 0.8 * unleaked


def test_odd_documents_pass_through(spark, sf_tiny):
    docs = written(with_clashing_columns(odd_documents(spark)), "odd")
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf_tiny), name)
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_run_writes_all_stages(spark, sf_tiny):
    assert corpus_pipeline.run(spark, sf_tiny).count() > 0
