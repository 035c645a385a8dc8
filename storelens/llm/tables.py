"""Written intermediate tables, bounded broadcasts and labelled samples shared by the corpus jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.sources.storage import shared_dir

#: Rows of a few numbers each that may be sent to every executor (about 100 MB as a hash table).
BROADCAST_ROWS = 1_000_000


def work_path(df: DataFrame, name: str) -> str:
    """A fresh folder below the cluster's shared folder for one written result."""
    return os.path.join(shared_dir(df.sparkSession), "storelens", name, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, never
    the steps before the written table.
    """
    path = work_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow written table for broadcasting when its row count allows it.

    A larger table is returned as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.count() <= rows else df


def text_key(text: str | Column = "text") -> Column:
    """A 64-bit key of a text; NULL texts share one key."""
    return F.xxhash64(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of all ids kept out of training; a NULL id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled training documents as (doc_id, text, label).

    Held-out ids never enter. The ids are picked by the smallest hash, so the
    sample is the same on every run and independent of the order of the table.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(picked), "doc_id")
    )
