"""Token-id files for training: ORC tables of document ids and their token ids.

The ids are stored as integer arrays, which ORC packs with run-length encoding, in
ascending document order. Row indexes and Bloom filters on ``doc_id`` let a reader
skip stripes and row groups that cannot hold a wanted document, and every stripe can
be read by a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from storelens.llm.tokenizing import encoder_of

#: Rows of an index entry, and bytes of a stripe: small enough to read one by one, large enough to scan.
FILE_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole documents and write them to ``path`` in ascending ``doc_id`` order.

    Columns: ``doc_id``; ``part``, the number of the range of ids the row was written
    with; ``start``, the tokens before it in that range; ``ids``, its token ids with
    ``end_id`` at the end. A NULL or empty text has the end id alone. NULL ids come
    first; rows with equal ids follow each other by their text's hash, and many of
    them are spread over several ranges.
    """
    ordered = (
        docs.select("doc_id", "text")
        .withColumn("__hash", F.xxhash64("text"))
        .withColumn("__row", F.monotonically_increasing_id())
        .repartitionByRange("doc_id", "__hash", "__row")
        .sortWithinPartitions("doc_id", "__hash", "__row")
        .select("doc_id", F.spark_partition_id().alias("part"), "text")
    )
    schema = StructType([
        ordered.schema["doc_id"],
        StructField("part", IntegerType()),
        StructField("start", LongType()),
        StructField("ids", ArrayType(IntegerType())),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        before = 0
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for first in range(0, len(texts), 500):
                encoded = [ids + end for ids in encoder.ids_of_each(texts[first : first + 500].to_pylist())]
                lengths = np.array([len(ids) // 4 for ids in encoded], np.int64)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                values = np.frombuffer(b"".join(encoded), "<i4")
                rows = batch.slice(first, len(encoded))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("part"),
                        pa.array(before + offsets[:-1]),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                    ],
                    names=["doc_id", "part", "start", "ids"],
                )
                before += int(offsets[-1])

    ordered.mapInArrow(encode, schema).write.options(**FILE_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on ``doc_id`` reach the files' indexes."""
    return spark.read.orc(path)


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` over all files, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Only one total per written
    range is summed up in order; the place within a range is stored with the row.
    """
    stored = read_token_files(spark, path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        stored.groupBy("part")
        .agg(F.max(F.col("start") + F.size("ids")).alias("__total"))
        .select("part", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"))
    )
    numbers = [StructField(name, LongType()) for name in ("start", "n_tokens", "ids_crc32")]
    schema = StructType([stored.schema["doc_id"], stored.schema["part"], *numbers])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder_of.cache_clear()  # a worker process that wrote files before still remembers their words
        for batch in batches:
            ids = batch.column("ids")
            values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("part"),
                    batch.column("start"),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array(sums, pa.int64()),
                ],
                names=schema.names,
            )

    return (
        stored.mapInArrow(check, schema)
        .join(ranges, "part")
        .select("doc_id", (F.col("start") + F.col("__before")).alias("start"), "n_tokens", "ids_crc32")
    )
