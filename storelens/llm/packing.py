"""Documents packed into training sequences of a fixed number of tokens.

Best-fit decreasing: the longest pieces go first, each into the sequence with the least room that
still holds it. Pieces of one length are alike, so the packing is planned from the number of
pieces of each length, which is small whatever the size of the corpus. The plan names, for each
length, runs of pieces and the sequences that take them. Spark numbers the pieces of a length and
looks up their run; texts and token ids never leave the executors.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from storelens.llm.tables import broadcast_if_small, written
from storelens.llm.tokenizing import encoder_of

#: Columns of a plan: the pieces ``first`` to before ``last`` of a length go to sequences from ``sequence`` on,
#: ``each`` to a sequence, behind ``offset`` tokens.
RUN = "length long, first long, last long, sequence long, each long, offset long"


class OpenSequences:
    """Sequences by their remaining room, in a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.filled[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from ``first`` on with the same room."""
        if count and room:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, need: int) -> tuple[int, int, int] | None:
        """Remove the tightest run of sequences with at least ``need`` room, as (room, first, count)."""
        node = self.leaves + need
        while not self.filled[node]:
            while node % 2:  # a right child: what lies further right is beside its parent
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def plan(pieces: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``pieces`` (their number by length), as rows of ``RUN``."""
    free, runs, used = OpenSequences(capacity), [], 0
    for length in sorted(pieces, reverse=True):
        done, count = 0, pieces[length]
        while done < count:
            fit = free.take(length)
            room, first, open_ = fit or (capacity, used, count - done)
            each = room // length
            full = min(open_, (count - done) // each)
            last = min(count - done - full * each, each) if full < open_ else 0
            for sequences, held in ((full, each), (1 if last else 0, last)):
                if sequences:
                    runs.append((length, done, done + sequences * held, first, held, capacity - room))
                    free.add(room - held * length, first, sequences)
                    done, first, open_ = done + sequences * held, first + sequences, open_ - sequences
            if fit:
                free.add(room, first, open_)
            else:
                used = first
    return runs


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of whole documents in pieces of at most ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``ids``, ``length``;
    ``part`` and ``place`` number the pieces of a length that one task has met.
    """
    texts = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    schema = StructType([
        texts.schema["doc_id"],
        texts.schema["part"],
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("place", LongType()),
        StructField("ids", ArrayType(IntegerType())),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        met = [0] * (capacity + 1)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for first in range(0, len(texts), 500):
                encoded = [ids + end for ids in encoder.ids_of_each(texts[first : first + 500].to_pylist())]
                rows, starts, lengths, places = [], [], [], []
                for row, ids in enumerate(encoded, first):
                    for start in range(0, len(ids) // 4, capacity):
                        length = min(capacity, len(ids) // 4 - start)
                        rows.append(row), starts.append(start), lengths.append(length), places.append(met[length])
                        met[length] += 1
                held = batch.select(["doc_id", "part"]).take(pa.array(rows))
                starts = np.array(starts, np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                numbers = [pa.array((starts // capacity).astype(np.int32)), pa.array(starts), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays([*held.columns, *numbers, pa.array(places, pa.int64()), ids], names=schema.names)

    return texts.mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pack whole documents into few sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a NULL or empty text has the end id alone. Only
    documents longer than ``capacity`` are cut. Result: a row per piece with ``doc_id``, ``piece``,
    ``start``, ``ids``, ``length``, ``sequence_id`` and its ``offset`` there. Repeated rows are packed
    each; other columns are ignored.
    """
    pieces = written(encode_pieces(docs, tokenizer, end_id, capacity), "packing")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "packing")
    before = counts.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    lengths = {row["length"]: row["pieces"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    runs = docs.sparkSession.createDataFrame(plan(lengths, capacity), RUN).withColumnRenamed("length", "of_length")
    number = F.col("place") + F.col("before")
    held = (F.col("length") == F.col("of_length")) & (number >= F.col("first")) & (number < F.col("last"))
    at = number - F.col("first")
    return (
        pieces.join(broadcast_if_small(before), ["part", "length"])
        .join(F.broadcast(runs), held)  # a few runs for each length up to the capacity
        .select(
            "doc_id",
            "piece",
            "start",
            "ids",
            "length",
            (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
            (F.col("offset") + at % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def ids_checksum(ids: str | Column) -> Column:
    """The CRC-32 of token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder_of.cache_clear()  # a worker process that encoded texts before still remembers their words
        for lists in batches:
            values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
            ends = lists.offsets.to_numpy()
            yield pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return checksum(ids)
