"""From raw documents to token files: five stages, each applied to what the one before kept.

Toxic documents, surplus near-duplicates and documents with benchmark items are removed, the
sources are mixed to their target weights, and the mixture is written as token ids. Every
stage's result is written before the next one starts, so a lost executor or a stopped run
never repeats a finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontamination, mixing, near_duplicates, tables, token_files, toxicity
from storelens.llm.queries import END_ID, TOKENIZER


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged by a model learned from the labels."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates (80% of five-word shingles): that with the smallest id."""
    return near_duplicates.without_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = tables.written(leaks.select(F.col("doc_id").alias("__leaked")).distinct(), "leaks")
    return docs.join(tables.broadcast_if_small(found), F.col("doc_id").eqNullSafe(F.col("__leaked")), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated by their source's rate, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixture; returns what they hold per document."""
    path = tables.work_path(docs, "token_files")
    token_files.write_token_files(docs, path, TOKENIZER, END_ID)
    return token_files.describe_token_files(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_leaks),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
