"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import collocations, decontamination, mixing, near_duplicates, packing, pages, quality, sharding
from storelens.llm import tables, token_counts, token_files, toxicity

#: Tokenizer file of the token jobs, found by each worker.
TOKENIZER = os.path.join("$TOKENIZER_DIR", "word_bpe_49k.json")
END_ID = 1
#: What ends a document in a packed sequence.
PACKED_END_ID = 0
CONTEXT_TOKENS = 2048
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, place in the shard and shard after growing by one, for every document."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.shard_rows(sizes, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds one training context."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), TOKENIZER, CONTEXT_TOKENS)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page with its length."""
    texts = _table(spark, folder, "pages").select("page_id", "url", pages.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", tables.held_out().alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    groups = near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=2, threshold=0.8)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    weights = quality.learn_quality(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", tables.held_out().alias("held_out"), quality.quality("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated and shuffled so that small sources gain weight."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to token files and describe what the files hold."""
    docs = _table(spark, folder, "documents")
    path = tables.work_path(docs, "token_files")
    token_files.write_token_files(docs, path, TOKENIZER, END_ID)
    return token_files.describe_token_files(spark, path)


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of a document in training sequences of one context each."""
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs, TOKENIZER, PACKED_END_ID, CONTEXT_TOKENS).select(
        "doc_id", "piece", "start", "length", packing.ids_checksum("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
