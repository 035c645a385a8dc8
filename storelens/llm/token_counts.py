"""Exact token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tokenizing import encoder_of


def token_count(text: str | Column, tokenizer: str) -> Column:
    """Number of tokens of a text; an empty or NULL text has none.

    ``tokenizer`` is the path of a ``tokenizers`` file; environment variables in it
    are expanded by the worker that reads it.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(tokenizer)
        for texts in batches:
            texts = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array([len(ids) // 4 for ids in encoder.ids_of_each(texts)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Per document its id, size in bytes, number of tokens and whether that exceeds ``limit``."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
