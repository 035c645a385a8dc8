"""Phrases whose words occur together more often than chance would have it.

Phrases are counted one length after the other. A phrase can only be frequent if both phrases
that it holds with one word less are, so each pass over the texts looks at those alone. Which
these are is told by a bit map of fixed size; what it lets through by mistake is counted too
and then dropped, so no count depends on it.

Every task counts its phrases in a trie over word ids whose leaves are hash tables (see
``PhraseTrie``). When the trie is full, its largest subtrees leave it as sorted runs, and Spark
merges the runs of all tasks by the phrases that they begin with.

Word ids and phrase keys are 64-bit hashes. Even among a billion different phrases, a single
collision has a chance of 3%.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.hashing import Alphabet, scramble, text_blocks
from storelens.llm.tables import broadcast_if_small, written

#: Phrases kept in a task's trie before subtrees leave it, and entries of a hash table before it is split.
TRIE_ROWS, TABLE_ROWS = 1_000_000, 100_000
#: Bits of an id by which a node of the trie branches.
DIGIT = 4
#: Bits of the map that tells which phrases of the length before are frequent.
MAP_BITS = 26
#: Characters that end a piece of text; no phrase goes across them.
BREAKS = ".,;:!?\n\x0b\x0c\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK, _WORD, _BREAK = range(3)
_CODES = Alphabet(lower=True).codes.copy()
_KINDS = np.full(256, _WORD, np.uint8)
_KINDS[[ord(" "), ord("\t")]] = _BLANK
_KINDS[[ord(c) for c in BREAKS]] = _BREAK
_CODES[_KINDS != _WORD] = 0


def phrase_keys(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of the phrase without its last and without its first word.

    The key of a single word comes from its language and the word's id.
    """
    return scramble(begins * _STEP + ends)


class PhraseTrie:
    """Counts phrases, given by the ids of what they begin and end with.

    The two upper levels branch by bits of the first id, those below by bits of the last, so phrases that
    begin alike part too. A leaf is a table ordered by the hash of the phrase; new phrases are merged
    into it in bulk, and when it has grown too large, it bursts into leaves of its own.
    """

    def __init__(self, depth: int = 0):
        self.depth = depth
        self.children: list[PhraseTrie] = []
        #: First ids, last ids and counts, and with words a document of each; merged when they are many.
        self.tables: list[np.ndarray] = []
        self.merged = 0

    @property
    def rows(self) -> int:
        return sum(child.rows for child in self.children) + sum(table.shape[1] for table in self.tables)

    def add(self, table: np.ndarray) -> None:
        if self.children:
            digits = (table[int(self.depth > 1)] >> np.uint64(DIGIT * self.depth)) & np.uint64((1 << DIGIT) - 1)
            order = np.argsort(digits, kind="stable")
            for child, part in zip(self.children, np.split(order, np.searchsorted(digits[order], np.arange(1, 1 << DIGIT)))):
                if len(part):
                    child.add(table[:, part])
            return
        self.tables.append(table)
        if self.rows > 2 * self.merged + TABLE_ROWS // 2:
            merged = self._merge()
            if self.merged > TABLE_ROWS and DIGIT * self.depth < 64:
                self.children = [PhraseTrie(self.depth + 1) for _ in range(1 << DIGIT)]
                self.tables, self.merged = [], 0
                self.add(merged)

    def _merge(self) -> np.ndarray:
        table = np.concatenate(self.tables, axis=1)
        keys = phrase_keys(table[0], table[1])
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        counts = np.add.reduceat(table[2][order], starts)
        merged = np.stack([*table[:2, order[starts]], counts, *[np.minimum.reduceat(row[order], starts) for row in table[3:]]])
        self.tables, self.merged = [merged], merged.shape[1]
        return merged

    def runs(self, keep: int = 0) -> Iterator[np.ndarray]:
        """Take out the largest subtrees, each as sorted tables, until at most ``keep`` rows are left."""
        subtrees = sorted(self.children or [self], key=lambda subtree: -subtree.rows)
        left = self.rows
        for subtree in subtrees:
            if left <= keep:
                break
            left -= subtree.rows
            yield from subtree._emptied()

    def _emptied(self) -> Iterator[np.ndarray]:
        for child in self.children:
            yield from child._emptied()
        if self.tables:
            yield self._merge()
        self.children, self.tables, self.merged = [], [], 0


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of every word in a block of texts: its id, first byte, end, and the numbers of its piece and text."""
    kinds = _KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    word = kinds == _WORD
    starts = np.flatnonzero(word & (cut[:-1] | np.concatenate([[True], ~word[:-1]])))
    ends = np.flatnonzero(word & (cut[1:] | np.concatenate([~word[1:], [True]]))) + 1
    if not len(starts):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)
    places = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, np.uint64(0x100000001B3)))
    mixed = _CODES[data[starts[0] :]] * powers[np.minimum(places, len(powers) - 1)]
    pieces = np.cumsum((kinds == _BREAK) | cut[:-1])[starts]
    return scramble(np.add.reduceat(mixed, starts - starts[0])), starts, ends, pieces, np.searchsorted(bounds, starts, "right") - 1


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of a batch of texts: their bytes, and of every word its row, language, id, first byte, end and piece."""
    languages = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
    for row, data, bounds in text_blocks(batch.column("text")):
        words, starts, ends, pieces, rows = _words(data, bounds)
        yield data, row + rows, languages[row + rows], words, starts, ends, pieces


def _map_of(phrases: DataFrame) -> np.ndarray:
    """The bit map of a table's keys; at most 2 ** (MAP_BITS - 6) numbers leave the executors."""
    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    found = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _counted(texts: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """(head, tail, n) of the phrases of ``size`` words both of whose parts may be frequent.

    ``head`` and ``tail`` are the keys of the phrase without its last and without its first word;
    those of a single word are its language and its id. A word also has the ``document`` of one of its places.
    """
    names = ["head", "tail", "n", "document"][: 3 + (size == 1)]

    def batch_of(table: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(row) for row in table.view(np.int64)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            documents = batch.column("document").to_numpy(zero_copy_only=False).view(np.uint64)
            for _, rows, language, words, _, _, pieces in _blocks(batch):
                if size == 1:
                    heads, tails = language, words
                else:
                    keys = phrase_keys(language, words)
                    for _ in range(size - 2):
                        keys = phrase_keys(keys[:-1], keys[1:])
                    known = _in_map(frequent, keys)
                    at = np.flatnonzero(known[:-1] & known[1:] & (pieces[: 1 - size] == pieces[size - 1 :]))
                    heads, tails = keys[at], keys[at + 1]
                if len(heads):
                    example = [documents[rows]] if size == 1 else []
                    trie.add(np.stack([heads, tails, np.ones(len(heads), np.uint64), *example]))
                if trie.rows > TRIE_ROWS:
                    yield from map(batch_of, trie.runs(TRIE_ROWS // 2))
        yield from map(batch_of, trie.runs())

    found = texts.mapInArrow(count, ", ".join(f"{name} long" for name in names)).groupBy("head", "tail")
    return found.agg(F.sum("n").alias("n"), *[F.min(name).alias(name) for name in names[3:]])


def _with_keys(phrases: DataFrame) -> DataFrame:
    @F.arrow_udf("long")
    def key(head: pa.Array, tail: pa.Array) -> pa.Array:
        parts = [part.to_numpy(zero_copy_only=False).view(np.uint64) for part in (head, tail)]
        return pa.array(phrase_keys(*parts).view(np.int64))

    return phrases.withColumn("key", key("head", "tail"))


def _spelled(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(key, word) of the words, each read from the one ``document`` that was noted for it."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("keys").to_pylist()
            for data, rows, language, words, starts, ends, _ in _blocks(batch):
                keys = phrase_keys(language, words).view(np.int64)
                found, spelled = [], []
                own, firsts = np.unique(rows, return_index=True)
                for row, first, last in zip(own, firsts, [*firsts[1:], len(rows)]):
                    places = dict(zip(keys[first:last].tolist(), range(first, last)))
                    at = [places[key] for key in wanted[row] if key in places]
                    found += keys[at].tolist()
                    spelled += [data[starts[k] : ends[k]].tobytes().lower() for k in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int64()), pa.array(spelled, pa.binary()).cast(pa.string())], names=["key", "word"]
                )

    wanted = written(words.groupBy("document").agg(F.collect_list("key").alias("keys")), "collocations")
    noted = texts.join(broadcast_if_small(wanted), "document")
    return noted.select("language", "text", "keys").mapInArrow(spell, "key long, word string").dropDuplicates(["key"])


def _frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """Words and occurrences of each language, and the frequent phrases of 1, 2, ... words.

    ``lefts`` has the occurrences of a phrase's first word, first two words and so on, ``rights``
    those of its last word, last two words and so on.
    """
    words = written(_counted(texts, 1, None).withColumnRenamed("head", "language"), "collocations")
    frequent = written(_with_keys(words.where(F.col("n") >= least).withColumn("head", F.col("language"))), "collocations")
    in_map = _map_of(frequent)
    none = F.array().cast("array<long>")
    level = frequent.join(_spelled(texts, frequent), "key").select(
        "language", "head", "tail", "key", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
        none.alias("lefts"), none.alias("rights"),
    )
    levels = [written(level, "collocations")]
    for size in range(2, longest + 1):
        shorter = levels[-1]
        found = _with_keys(_counted(texts, size, in_map).where(F.col("n") >= least))
        left = shorter.select("language", F.col("key").alias("head"), F.col("phrase").alias("begin"), F.concat("lefts", F.array("n")).alias("lefts"))
        right = shorter.select(F.col("key").alias("tail"), "last", F.concat("rights", F.array("n")).alias("rights"))
        phrases = found.join(left, "head").join(right, "tail").select(
            "language", "head", "tail", "key", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "n", "lefts", "rights"
        )
        levels.append(written(phrases, "collocations"))
        in_map = _map_of(levels[-1])
    return words.groupBy("language").agg(F.sum("n").alias("total")), levels


def _weakest_cut(phrase_count: Column, total: Column) -> Column:
    """The cut of a phrase into two parts that chance explains best, as (score, cut, l, r).

    Numbers are multiplied as decimals of 38 digits, so the score is exact.
    """

    def exact(number: Column, digits: int) -> Column:
        return number.cast(f"decimal({digits},0)")

    def cut(after: Column) -> Column:
        left, right = F.element_at("lefts", after), F.element_at("rights", F.size("rights") + 1 - after)
        score = F.call_function("div", exact(1000 * phrase_count, 18) * exact(total, 18), exact(left, 18) * exact(right, 18))
        return F.struct(score.alias("score"), after.alias("cut"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("lefts")), cut))


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, absorbed: int = 100
) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words of each language.

    ``docs`` has ``text`` and ``lang``; documents without a language share the language ``und``.
    A to Z count as a to z. Phrases that occur fewer than ``least`` times are left out, and so are
    those that stand inside a longer phrase in at least ``absorbed`` percent of their occurrences.

    The score is 1000 times the ratio of a phrase's occurrences to those that chance would give its
    two parts, at the cut where that is least. Result: ``lang``, ``rank`` (from 1), ``phrase``,
    ``a`` (its occurrences), ``l`` and ``r`` (those of its parts), ``n`` (all words of the
    language) and ``score``. NULL and empty texts have no words; other columns are ignored.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("language"), "text", F.xxhash64(lang, "text").alias("document"))
    names = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language")).distinct()
    totals, levels = _frequent_phrases(texts, longest, least)
    phrases = reduce(DataFrame.unionByName, levels[1:])
    longer = phrases.where(F.size("lefts") > 1).select(F.explode(F.array("head", "tail")).alias("key"), "n")
    longer = longer.groupBy("key").agg(F.max("n").alias("inside"))
    free = phrases.join(longer, "key", "left").where(F.coalesce(100 * F.col("inside") < absorbed * F.col("n"), F.lit(True)))
    scored = (
        free.join(totals.join(names, "language"), "language")
        .withColumn("weakest", _weakest_cut(F.col("n"), F.col("total")))
        .select("lang", "phrase", F.col("n").alias("a"), "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        scored.withColumn("rank", place)
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
