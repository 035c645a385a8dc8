"""Near-duplicate documents by MinHash signatures and sequential Bayesian verification.

Documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold, and a group is all that links connect. The steps:

1. Each text becomes its set of shingle hashes, a MinHash signature and the hashes of the
   signature's bands. Texts with the same set are one node from here on.
2. Sets that agree on a whole band are candidates. In each band bucket, every member is first
   compared with its most connected one, the centre. Members linked with it need no further
   comparison with each other. One that is not can only be like another member if both differ
   from the centre in the same shingles, so only such pairs are compared (see ``_remaining``).
   A bucket of many edited copies thus needs about as many comparisons as it has members.
3. A candidate's signatures are compared batch by batch. As soon as the posterior probability
   that the similarity reaches the threshold falls below ``MISS``, the pair is dropped.
4. Survivors are confirmed on their full shingle sets.

A pair at the threshold shares a band with probability 1 - (1 - 0.8**7)**48, above 0.99998.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from storelens.llm.components import components
from storelens.llm.hashing import Alphabet, scramble, shingle_sets
from storelens.llm.tables import broadcast_if_small, text_key, written

BANDS, BAND_ROWS = 48, 7
#: Rows whose shingle sets are held at a time.
SLICE_ROWS = 500
#: Signature values compared at a time, and the probability at which a similar pair may be dropped.
BATCH, MISS = 28, 1e-7
_PICKS = np.random.default_rng(5).integers(0, 1 << 32, (2, BANDS * BAND_ROWS, 1), np.uint32)
_MIXES = np.random.default_rng(6).integers(0, 1 << 63, BAND_ROWS, np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 1024):
        np.minimum(least, ((_PICKS[0] | np.uint32(1)) * values[k : k + 1024] + _PICKS[1]).min(axis=1), out=least)
    return least


def _set_id(shingles: np.ndarray) -> int:
    mixed = scramble(shingles)
    return int(scramble(np.array([mixed.sum() ^ np.uint64(len(shingles))]))[0].view(np.int64))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row its doc_id, text key, set size, set id, band hashes and one byte of each signature value.

    A text without words has size 0 and no set id.
    """
    schema = StructType([
        docs.schema["doc_id"],
        StructField("text_key", LongType()),
        StructField("n_shingles", LongType()),
        StructField("set_id", LongType()),
        StructField("bands", ArrayType(LongType())),
        StructField("signature", BinaryType()),
    ])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        numbers = np.arange(BANDS, dtype=np.uint64)
        for batch in _slices(batches):
            sizes, ids, bands, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words, alphabet):
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None), bands.append(None), signatures.append(None)
                    continue
                values = signature(shingles)
                ids.append(_set_id(shingles))
                keys = (values.reshape(BANDS, BAND_ROWS).astype(np.uint64) * _MIXES).sum(axis=1)
                bands.append(scramble(keys + scramble(numbers)).view(np.int64))
                signatures.append(values.astype(np.uint8).tobytes())
            columns = [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(sizes, pa.int64()),
                pa.array(ids, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(signatures, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text", text_key().alias("text_key")).mapInArrow(sketch, schema)


def fewest_matches(threshold: float) -> np.ndarray:
    """After each batch, the fewest agreeing values that keep a pair in play.

    The similarity has a uniform prior; one byte of two different values agrees by chance
    once in 256 times.
    """
    similarity = np.linspace(0, 1, 2001)[1:-1]
    agree = similarity + (1 - similarity) / 256
    fewest = []
    for seen in range(BATCH, BANDS * BAND_ROWS + 1, BATCH):
        matches = np.arange(seen + 1)[:, None]
        logs = matches * np.log(agree) + (seen - matches) * np.log1p(-agree)
        weights = np.exp(logs - logs.max(axis=1, keepdims=True))
        similar = weights[:, similarity >= threshold].sum(axis=1) / weights.sum(axis=1)
        fewest.append(int(np.argmax(similar >= MISS)))
    return np.array(fewest)


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether two signatures survive the sequential comparison."""
    fewest = fewest_matches(threshold)

    @F.pandas_udf("boolean")
    def verify(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (left, right))
        alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
        for k, least in enumerate(fewest):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            matches[alive] += (x[alive, batch] == y[alive, batch]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        kept = np.zeros(len(left), bool)
        kept[alive] = True
        return pd.Series(kept)

    return verify(a, b)


def _full_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the wanted set ids, read again from one text of each."""
    schema = StructType([StructField("set_id", LongType()), StructField("shingles", ArrayType(LongType()))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in _slices(batches):
            found = list(shingle_sets(batch.column("text"), words, alphabet))
            ids = pa.array([_set_id(s) for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=schema.names
            )

    texts = broadcast_if_small(written(sets.join(wanted, "set_id").select("text_key", "doc_id"), "near_duplicates"))
    keyed = docs.select("text", text_key().alias("text_key"), F.col("doc_id").alias("__id"))
    same = (keyed["text_key"] == texts["text_key"]) & keyed["__id"].eqNullSafe(texts["doc_id"])
    found = keyed.join(texts, same, "left_semi").select("text").mapInArrow(collect, schema)
    return written(found.dropDuplicates(["set_id"]), "near_duplicates")


def _links(sets: DataFrame, full: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of set ids whose similarity reaches the threshold."""
    marks = sets.select("set_id", "signature", "n_shingles")
    a, b = (marks.select(*[F.col(c).alias(f"{c}_{side}") for c in marks.columns]) for side in "ab")
    sizes = F.least("n_shingles_a", "n_shingles_b") >= threshold * F.greatest("n_shingles_a", "n_shingles_b") - 1e-6
    likely = (
        pairs.join(a, F.col("a") == F.col("set_id_a"))
        .join(b, F.col("b") == F.col("set_id_b"))
        .where(sizes)
        .where(may_be_similar("signature_a", "signature_b", threshold))
        .select("a", "b")
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - common
    compared = likely.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
    return written(compared.where(100 * common >= round(100 * threshold) * either).select("a", "b"), "near_duplicates")


def _remaining(stars: DataFrame, links: DataFrame, full: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs of bucket members that may be similar although one is not linked with their centre.

    Let D(x) be the shingles in which x and the centre c differ, and f = (1 - t) / (1 + t) for the
    threshold t. Similar x and y differ in at most f (|x| + |y|) shingles, while an unlinked x has
    |D(x)| > f (|x| + |c|). Hence D(x) and D(y) share more than (|D(y)| + f (|c| - |y|)) / 2 shingles,
    and at least |D(y)| - |y| (1 - t) / t. All but that many of D(y), plus one, must then hold a shared
    one, and y is looked up by these alone. Those that y has and c lacks come first: few others
    have them. For a given x the count of shared shingles is known exactly, which shortens the list
    further. No similar pair is lost.
    """
    f, most = (1 - threshold) / (1 + threshold), (1 - threshold) / threshold
    placed = (
        stars.join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left")
        .join(full.toDF("a", "centre"), "a")
        .join(full.toDF("b", "own"), "b")
        .join(groups.toDF("b", "group"), "b", "left")
        .select(
            "a",
            "b",
            F.coalesce("group", "b").alias("group"),
            F.coalesce("linked", F.lit(False)).alias("linked"),
            F.size("own").alias("size"),
            (F.size("centre") - F.size("own")).alias("larger"),
            F.concat(F.array_except("own", "centre"), F.array_except("centre", "own")).alias("differing"),
        )
    )
    few = F.least(F.ceil((F.size("differing") - f * F.col("larger")) / 2 + 1e-6), F.floor(most * F.col("size") + 1e-6) + 1)
    x = placed.where("not linked").select(
        "a",
        F.col("b").alias("x"),
        F.col("group").alias("x_group"),
        F.col("size").alias("x_size"),
        F.size("differing").alias("x_differs"),
        F.explode("differing").alias("shingle"),
    )
    first = F.slice("differing", F.lit(1), few.cast("int"))
    y = placed.select(
        "a", "b", "group", "size", F.size("differing").alias("differs"), F.posexplode(first).alias("place", "shingle")
    )
    shared = F.ceil((F.col("x_differs") + F.col("differs") - f * (F.col("x_size") + F.col("size"))) / 2 - 1e-6)
    near = (F.least("size", "x_size") >= threshold * F.greatest("size", "x_size") - 1e-6) & (
        F.col("place") + shared <= F.col("differs")
    )
    return (
        x.join(y, ["a", "shingle"])
        .where((F.col("group") != F.col("x_group")) & near)
        .select(F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b"))
        .distinct()
    )


def _centres(crowded: DataFrame) -> DataFrame:
    """The member of each bucket that the others are first compared with: that with most bucket mates in all.

    Edited copies of a text are often more like the text than like each other; the text
    then shares more bands, and comparing with it connects them all.
    """
    mates = crowded.groupBy("set_id").agg(F.sum("size").alias("mates"))
    most = F.max(F.struct("mates", "set_id")).alias("most")
    return crowded.join(mates, "set_id").groupBy("band").agg(most).select("band", F.col("most.set_id").alias("first"))


def _grouped(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """(doc_id, text_key, n_shingles, group) of every row; rows with equal ``group`` are near-duplicates."""
    rows = written(sketches(docs, words), "near_duplicates")
    sets = written(rows.where("set_id is not null").dropDuplicates(["set_id"]), "near_duplicates")
    members = sets.select("set_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = written(members.join(shared, "band"), "near_duplicates")
    buckets = written(crowded.join(_centres(crowded), "band").select("band", "set_id", "first"), "near_duplicates")

    full = _full_sets(docs, sets, buckets.select("set_id").distinct(), words)
    stars = buckets.where("set_id <> first").select(F.col("first").alias("a"), F.col("set_id").alias("b"))
    stars = written(stars.distinct(), "near_duplicates")
    links = _links(sets, full, stars, threshold)
    groups = components(links)
    more = _links(sets, full, _remaining(stars, links, full, groups, threshold), threshold)
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    return rows.join(groups.toDF("set_id", "group"), "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("group", "set_id").alias("group")
    )


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group near-duplicate documents.

    Returns a row per input row: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of its group) and ``kept`` (whether that is its own). Words are runs
    without white space, with A to Z in lower case. A text with fewer than ``words`` words
    has one shingle, its whole word sequence. Empty and NULL texts are linked with nothing.
    Rows with a NULL doc_id take part, and are kept when their group has no other id.
    ``threshold`` counts in whole percent.
    """
    named = _grouped(docs, words, threshold)
    smallest = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("size"))
    component = F.coalesce("smallest", "doc_id")
    return named.join(smallest.where("size > 1"), "group", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def without_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of every group of near-duplicates, with all columns: that with the smallest id.

    Rows without an id come last, and rows that share an id are told apart by their text. Of rows that
    repeat both, one is kept. Texts without words are near-duplicates of nothing else.
    """
    groups = written(_grouped(docs, words, threshold), "near_duplicates")
    ids = ["doc_id", "text_key"]
    place = F.struct(F.col("doc_id").isNull(), *ids)
    of_groups = groups.where("group is not null").groupBy("group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("rows"))
    firsts = broadcast_if_small(written(of_groups.where("rows > 1").drop("rows"), "near_duplicates"))
    surplus = groups.join(firsts, "group").where(place > F.col("first")).select(ids).distinct()
    repeated = groups.groupBy(ids).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(ids)

    def among(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        listed = broadcast_if_small(listed.toDF("__id", "__text"))
        same = F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key() == F.col("__text"))
        return rows.join(listed, same, how)

    kept = among(docs, written(surplus, "near_duplicates"), "left_anti")
    repeated = written(repeated, "near_duplicates")
    if repeated.isEmpty():
        return kept
    once = among(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return among(kept, repeated, "left_anti").unionByName(once)
