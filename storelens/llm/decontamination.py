"""Finding benchmark items that leaked into a corpus.

An item has leaked where a document window of its length shares at least ``SIMILARITY`` of
the five-word shingles of both, each weighing its length. Windows are found by fingerprint:

1. Windows of an item's length are laid where a document shares a shingle with an item, so that
   the shared shingle has the same place in both.
2. SimHash fingerprints of windows and items are compared by blocks of their bits: two fingerprints
   within ``RADIUS`` bits agree on one of ``RADIUS + 1`` blocks at least, so joining on the blocks
   finds every such pair.
3. The shingles of these pairs are compared exactly.

A fingerprint may lie outside the radius although the window is similar; that loses some of the
edited items, but none that was copied word for word. With ``exhaustive``, no similar window is
missed: it holds ``SIMILARITY`` of the item's weight, so it cannot lack all of the item's rarest
shingles once these weigh more than the rest of it, and every window over a place of those is
compared exactly.

Only built-in expressions and joins are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import BROADCAST_ROWS, broadcast_if_small, text_key, written

WORDS = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ.
RADIUS = 20
#: First bits of the blocks, and the end of the last.
EDGES = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]


def words_of(text: str | Column) -> Column:
    """Lower-case words without punctuation; none for a NULL text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda word: word != "")


def _starts(words: Column) -> Column:
    """Places at which a shingle of ``WORDS`` words begins."""
    most = F.size(words) - WORDS
    return F.when(most >= 0, F.sequence(F.lit(0), most)).otherwise(F.array().cast("array<int>"))


def _key(words: Column, place: Column) -> Column:
    return F.xxhash64(*[F.get(words, place + k) for k in range(WORDS)])


def shingle_keys(words: Column) -> Column:
    """Hashes of all runs of ``WORDS`` words, in order."""
    return F.transform(_starts(words), lambda i: _key(words, i))


def shingles(words: Column) -> Column:
    """All runs of ``WORDS`` words as text, in order."""
    return F.transform(_starts(words), lambda i: F.array_join(F.slice(words, i + 1, WORDS), " "))


def _weight(of: Column) -> Column:
    return F.aggregate(of, F.lit(0), lambda total, shingle: total + F.length(shingle))


def _rare_keys(items: DataFrame) -> DataFrame:
    """(key, item, length) of each item's rarest shingles, one of which every similar window holds.

    Rare are those that few items share. They are taken until they weigh more than the part
    of the item that a similar window may lack.
    """
    words = F.col("words")
    weighed = F.transform(
        _starts(words),
        lambda i: F.struct(
            _key(words, i).alias("key"), F.length(F.array_join(F.slice(words, i + 1, WORDS), " ")).alias("weight")
        ),
    )
    keys = items.select("item", "length", F.inline(weighed)).distinct()
    ranked = keys.join(keys.groupBy("key").agg(F.count("*").alias("holders")), "key")
    of_item = Window.partitionBy("item", "length")
    rarer = of_item.orderBy("holders", "key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("weight").over(rarer), F.lit(0))
    lacking = F.ceil((1 - SIMILARITY) * F.sum("weight").over(of_item))
    return ranked.withColumn("needed", before <= lacking).where("needed").select("key", "item", "length")


def _best_windows(passages: DataFrame) -> DataFrame:
    """(doc_id, item_id, place, similarity) of the similar windows over places ``first`` to ``last``.

    Windows are cut short where the document begins or ends.
    """
    reach = F.col("length") - WORDS
    start = F.greatest(F.col("first") - reach, F.lit(0))
    near = passages.select(
        "doc_id", "item_id", "item_shingles", "length", "first", "last",
        start.alias("start"),
        F.slice(words_of("text"), start + 1, F.col("last") + F.col("length") - start).alias("near"),
    )
    windows = near.select(
        "doc_id", "item_id", "item_shingles", "length", "start",
        shingles(F.col("near")).alias("near"),
        F.explode(F.sequence(F.col("first") - reach, F.col("last"))).alias("begin"),
    )
    place = F.greatest("begin", F.lit(0))
    held = F.slice("near", place - F.col("start") + 1, reach + 1 + F.least("begin", F.lit(0)))
    compared = windows.select("doc_id", "item_id", "item_shingles", place.alias("place"), F.array_distinct(held).alias("held"))
    common = compared.withColumn("common", _weight(F.array_intersect("held", "item_shingles")))
    either = _weight(F.col("held")) + _weight(F.col("item_shingles")) - F.col("common")
    return common.select("doc_id", "item_id", "place", (F.col("common") / either).alias("similarity")).where(
        F.col("similarity") >= SIMILARITY
    )


def simhash(words: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority of that bit over the hashes of the words."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def majority(bits: Column, place: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        votes = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.when(h.bitwiseAND(bit) != 0, 1).otherwise(-1))
        return F.when(votes > 0, bits.bitwiseOR(bit)).otherwise(bits)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), majority)


def _blocks(fingerprint: str) -> Column:
    """The numbered blocks of a fingerprint's bits."""
    return F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
        for k, (a, b) in enumerate(zip(EDGES[:-1], EDGES[1:]))
    ])


def _similar_prints(docs: DataFrame, items: DataFrame, block_rows: int) -> DataFrame:
    """(doc_id, item_id, place, similarity) of the similar windows whose fingerprints lie within the radius."""
    keys = items.select("length", F.posexplode(shingle_keys(F.col("words"))).alias("item_place", "key")).distinct()
    keys = written(keys, "leaks")
    passes = -(-keys.count() // block_rows) or 1
    worded = docs.select("doc_id", words_of("text").alias("words"))
    placed = worded.select("doc_id", "words", F.posexplode(shingle_keys(F.col("words"))).alias("place", "key"))
    begin = F.greatest(F.col("place") - F.col("item_place"), F.lit(0))
    found = [
        placed.join(F.broadcast(keys.where(F.pmod("key", F.lit(passes)) == k)), "key").select(
            "doc_id", begin.alias("place"), "length", F.slice("words", begin + 1, F.col("length")).alias("window")
        )
        for k in range(passes)
    ]
    windows = written(reduce(DataFrame.unionByName, found).distinct().withColumn("print", simhash(F.col("window"))), "leaks")
    of_items = items.select("item_id", "length", "words", simhash(F.col("words")).alias("item_print"))
    pairs = windows.select("*", F.inline(_blocks("print"))).join(
        of_items.select("*", F.inline(_blocks("item_print"))), ["length", "block", "bits"]
    )
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    masks = F.array(*[F.lit((1 << b) - (1 << a)).cast("decimal(20,0)").cast("long") if b < 64 else F.lit(-(1 << a)) for a, b in zip(EDGES[:-1], EDGES[1:])])
    met_before = F.exists(F.slice(masks, F.lit(1), F.col("block")), lambda mask: differing.bitwiseAND(mask) == 0)
    near = pairs.where((F.bit_count(differing) <= RADIUS) & ~met_before)
    compared = near.select(
        "doc_id", "item_id", "place",
        F.array_distinct(shingles(F.col("window"))).alias("a"),
        F.array_distinct(shingles(F.col("words"))).alias("b"),
    ).withColumn("common", _weight(F.array_intersect("a", "b")))
    similarity = F.col("common") / (_weight(F.col("a")) + _weight(F.col("b")) - F.col("common"))
    return compared.select("doc_id", "item_id", "place", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)


def _similar_windows(docs: DataFrame, items: DataFrame, block_rows: int) -> DataFrame:
    """(doc_id, item_id, place, similarity) of all similar windows."""
    keys = written(_rare_keys(items.select("item", "length", "words")), "leaks")
    passes = -(-keys.count() // block_rows) or 1
    placed = docs.select("doc_id", text_key().alias("text_key"), words_of("text").alias("words")).select(
        "doc_id", "text_key", F.posexplode(shingle_keys(F.col("words"))).alias("place", "key")
    )
    found = [placed.join(F.broadcast(keys.where(F.pmod("key", F.lit(passes)) == k)), "key") for k in range(passes)]
    spans = written(
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id", "text_key", "item", F.floor(F.col("place") / F.col("length")).alias("span"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"}),
        "leaks",
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("found_id")) & (text_key() == F.col("found_key"))
    passages = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(spans), same_text)
        .join(items.select("item", "item_id", "length", F.array_distinct(shingles(F.col("words"))).alias("item_shingles")), "item")
    )
    return _best_windows(passages)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, block_rows: int = BROADCAST_ROWS, exhaustive: bool = False
) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, place of the first word, similarity.

    Case, punctuation and white space do not count. Items shorter than five words prove
    nothing and match nothing. Each document and item is reported once, with its best
    window. Items are sent to the executors in blocks of at most about ``block_rows``
    shingles, so a large benchmark takes more passes over the documents, not more memory.
    NULL and empty texts hold nothing; other columns are ignored. ``exhaustive`` also finds edited
    items whose fingerprints differ in more than ``RADIUS`` bits, at about three times the cost.
    """
    worded = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") >= WORDS)
    items = written(
        worded.select("item_id", "words", F.size("words").alias("length"), F.xxhash64("words").alias("item")), "leaks"
    )
    search = _similar_windows if exhaustive else _similar_prints
    return (
        search(docs, items, block_rows)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("place"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("place"), "best.similarity")
    )
