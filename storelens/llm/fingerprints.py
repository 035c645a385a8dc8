"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of the text's paragraph digests. Each
digest is added to one cell of each of three tables; a cell keeps the number of its
digests, their exclusive-or and the exclusive-or of their check sums. Subtracting the
cells of two versions cancels the paragraphs they share. The rest is peeled: a cell that
holds a single digest gives it away, which is then taken out of its other two cells, and so
on until no cell is left. A fingerprint has a fixed size. To recover what two versions do not share, tables
with room for the digests of both are subtracted, and larger ones where peeling gets stuck.

Only built-in expressions and aggregates are used. The tables of a pair stay in one partition from the
first aggregate to the last, and empty cells take no space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import broadcast_if_small, written

#: Characters that end a stretch of a long line, with the rest of their word: marks that end sentences and, for text
#: without marks, a letter and some ideographs. Further ranges would make the class many times slower to match.
STOPS = r".!?bB\x{6600}-\x{67ff}"
#: Paragraphs are lines; the first characters of a line and each further stretch have digests of their own.
#: What the text says sets where a stretch ends, so that the cuts after an edit stay in place.
PARAGRAPH_PATTERN = (
    r"(?<![^\n])[^\n]{1,12}"
    rf"|[^\n{STOPS}]{{0,400}}+(?:[^\n \t]{{0,20}}+[ \t]|[^\n])"
    r"|[^\n]+"
)
TABLES = 3
#: Cells per table of a stored fingerprint.
STORED_CELLS = 8
#: Cells per table for each digest of a pair. Empty cells cost nothing, and at this load about one digest in two
#: million is left when each table has been searched once; pairs that keep any get larger tables.
SPACE = 8.0
#: Digests whose cells one task holds. A digest takes 8 bytes when it is moved, but its cells some hundred times
#: as many, so partitions sized by what is moved would not fit in memory.
TASK_DIGESTS = 250_000
#: Whether a cell holds anything.
FILLED = "n <> 0 or digest <> 0 or sum <> 0"


def _paragraphs(text: str | Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH_PATTERN), F.lit(0))


def paragraph_digests(text: str | Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for an empty or NULL text.

    Long lines are cut into stretches at places set by their content, so an edit changes the
    digests near it only, and a short text still keeps some of its digests. Only where 400
    characters hold no such place can an edit reach further, up to the next one.
    """
    return F.array_distinct(F.transform(_paragraphs(text), lambda p: F.xxhash64(p)))


def differing_paragraphs(text: str | Column, digests: str | Column) -> Column:
    """The paragraphs of a text whose digests are among the given ones, in order."""
    return F.filter(_paragraphs(text), lambda p: F.array_contains(digests, F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _cell(digest: Column, table: Column, cells: Column) -> Column:
    """The digest's cell, numbered through all tables."""
    return table * cells + F.pmod(F.xxhash64(digest, table, cells), cells)


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys, "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("sum").alias("sum")
    )


def _filled(elements: DataFrame, keys: list[str]) -> DataFrame:
    """Cells of signed digests: columns ``keys``, ``cells`` (per table), ``digest``, ``n``."""
    placed = elements.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1))))
    return _summed(
        placed.select(
            *keys,
            _cell(F.col("digest"), F.col("table"), F.col("cells")).alias("cell"),
            "n",
            "digest",
            _check(F.col("digest")).alias("sum"),
        ),
        keys,
    )


def _without(cell: Column, digest: Column) -> Column:
    """A cell after a digest was taken out of it (or put in, if its ``n`` is negative)."""
    return F.struct(
        (cell["n"] - digest["n"]).alias("n"),
        cell["digest"].bitwiseXOR(digest["digest"]).alias("digest"),
        cell["sum"].bitwiseXOR(digest["sum"]).alias("sum"),
    )


def _taken_out(cells: Column, digests: Column) -> Column:
    """A fingerprint's cells without some signed digests, each of which is placed once."""

    def placed(d: Column) -> Column:
        places = [_cell(d["digest"], F.lit(table), F.lit(STORED_CELLS)).alias(f"place{table}") for table in range(TABLES)]
        return F.struct(d["n"].alias("n"), d["digest"].alias("digest"), d["sum"].alias("sum"), *places)

    def remaining(of: Column, table: int) -> Column:
        first = table * STORED_CELLS
        own = lambda number: F.filter(of, lambda d: d[f"place{table}"] == number + first)
        return F.transform(F.slice(cells, first + 1, STORED_CELLS), lambda cell, number: F.aggregate(own(number), cell, _without))

    # The array around the placed digests gives them a name, so they are not placed again for every cell.
    named = F.array(F.transform(digests, placed))
    return F.element_at(F.transform(named, lambda of: F.concat(*[remaining(of, table) for table in range(TABLES)])), 1)


def fingerprint(digests: str | Column) -> Column:
    """The fingerprint of a text's digests: an array of the cells of all tables, each with ``n``, ``digest`` and ``sum``.

    Equal texts have equal fingerprints.
    """
    signed = F.transform(digests, lambda d: F.struct(F.lit(-1).cast("long").alias("n"), d.alias("digest"), _check(d).alias("sum")))
    empty = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("n", "digest", "sum")])
    return _taken_out(F.array_repeat(empty, TABLES * STORED_CELLS), signed)


def shown(fingerprint: str | Column) -> Column:
    """A fingerprint as text: the numbers, counts, digests and check sums of its filled cells in order."""
    numbered = F.transform(fingerprint, lambda cell, k: F.struct(k.alias("k"), cell.alias("cell")))
    filled = F.filter(numbered, lambda c: c["cell"]["n"] != 0)
    return F.array_join(
        F.transform(filled, lambda c: F.format_string("%02x%x:%016x%016x", c["k"], c["cell"]["n"], c["cell"]["digest"], c["cell"]["sum"])), " "
    )


def _peeled(cells: DataFrame, table: int) -> DataFrame:
    """Take the digests that stand alone in a cell of one table out of all their cells.

    A digest has one cell per table, so looking at one table at a time finds it once.
    Found digests go to cell -1, each on its own, where ``n`` tells the side it is from.
    """
    alone = (
        (F.col("cell") >= 0)
        & (F.floor(F.col("cell") / F.col("cells")) == table)
        & (F.abs("n") == 1)
        & (F.col("sum") == _check(F.col("digest")))
    )
    others = [
        F.struct(
            _cell(F.col("digest"), F.lit(other), F.col("cells")).alias("cell"),
            (-F.col("n")).alias("n"),
            "digest",
            "sum",
            F.lit(0).cast("long").alias("found"),
        )
        for other in range(TABLES)
        if other != table
    ]
    found = F.struct(F.lit(-1).cast("long").alias("cell"), "n", "digest", "sum", F.col("digest").alias("found"))
    kept = F.array(F.struct("cell", "n", "digest", "sum", "found"))
    moved = cells.select("pair", "cells", F.inline(F.when(alone, F.array(found, *others)).otherwise(kept)))
    return _summed(moved, ["pair", "cells", "found"]).where(FILLED)


def _parts(pairs: DataFrame) -> int:
    """Partitions for the cells of all pairs: more digests make more tasks, not larger ones."""
    digests = pairs.agg(F.sum(F.size("left") + F.size("right"))).first()[0] or 0
    return max(pairs.sparkSession.sparkContext.defaultParallelism, 1 + digests // TASK_DIGESTS)


def _compared(pairs: DataFrame, space: float) -> DataFrame:
    """The cells left of tables with ``space`` cells for each digest of a pair; recovered digests are in cell -1."""
    both = F.size("left") + F.size("right")
    sides = [F.struct(F.col(side).alias("digests"), F.lit(n).alias("n")) for side, n in (("left", 1), ("right", -1))]
    signed = pairs.repartition(_parts(pairs), "pair").select("pair", F.ceil(space * (both + 16)).alias("cells"), F.inline(F.array(*sides)))
    elements = signed.select("pair", "cells", "n", F.explode("digests").alias("digest"))
    cells = _filled(elements, ["pair", "cells"]).where(FILLED).withColumn("found", F.lit(0).cast("long"))
    return reduce(_peeled, range(TABLES), cells)


def _all_compared(pairs: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Aggregates of the cells of every pair that differs, from tables that are enlarged until all digests are found."""
    aggregates = [*[of.alias(name) for name, of in results.items()], F.max(F.col("cell") >= 0).alias("stuck")]
    peeled, pending, space = [], pairs, SPACE
    while True:
        compared = written(_compared(pending, space).groupBy("pair").agg(*aggregates), "fingerprints")
        peeled.append(compared.where(~F.col("stuck")))
        stuck = compared.where("stuck").select("pair")
        if stuck.isEmpty():
            return reduce(DataFrame.unionByName, peeled).drop("stuck")
        pending, space = pairs.join(broadcast_if_small(stuck), "pair", "left_semi"), space * 4


def _likeness(different: Column) -> Column:
    """Shared digests over all of both sides of a pair; two texts without paragraphs are alike (1)."""
    different = F.coalesce(different, F.lit(0))
    return F.coalesce(F.try_divide(F.col("size") - different, F.col("size") + different), F.lit(1.0))


def _sizes(pairs: DataFrame) -> DataFrame:
    return pairs.select("pair", (F.size("left") + F.size("right")).alias("size"))


def differences(pairs: DataFrame) -> DataFrame:
    """The paragraph digests that two versions do not share, and how alike the versions are.

    ``pairs`` has a unique ``pair`` and the digest arrays ``left`` and ``right``. Pass a written table, for it is
    read again when a pair needs larger tables. The result has ``pair``, ``only_left``, ``only_right`` and
    ``likeness``: shared digests over all of both, from 0 to 1. Two texts without paragraphs are alike (1).
    """
    sides = {"only_left": F.col("n") > 0, "only_right": F.col("n") < 0}
    lists = {name: F.collect_list(F.when((F.col("cell") < 0) & side, F.col("digest"))) for name, side in sides.items()}
    recovered = _all_compared(pairs, lists).withColumn("different", F.size("only_left") + F.size("only_right"))
    none = F.array().cast("array<long>")
    return _sizes(pairs).join(recovered, "pair", "left").select(
        "pair", *[F.sort_array(F.coalesce(name, none)).alias(name) for name in sides], _likeness(F.col("different")).alias("likeness")
    )


def likeness(pairs: DataFrame) -> DataFrame:
    """How alike the two versions of each pair are, as in ``differences``.

    The recovered digests are counted, not kept: those of unlike texts would take as much room as the texts' own.
    """
    count = {"different": F.count_if((F.col("cell") < 0) & (F.col("n") != 0))}
    return _sizes(pairs).join(_all_compared(pairs, count), "pair", "left").select("pair", _likeness(F.col("different")).alias("likeness"))


def compare_versions(rows: DataFrame, key: str, own: str, others: dict[str, str], scored: dict[str, str] | None = None) -> DataFrame:
    """Compare the text of every row with other versions of it.

    ``key`` is unique; ``own`` and the values of ``others`` are columns of paragraph digests. For each name in
    ``others`` the result adds ``near_<name>`` (see ``differences``) and the digests that only one side has,
    ``not_in_<name>`` and ``only_in_<name>``. Versions in ``scored`` get ``near_<name>`` alone, which spares
    writing the digests. Pass a written table.
    """
    compared = rows
    for name, other in (others | (scored or {})).items():
        pairs = rows.select(
            F.col(key).alias("pair"),
            F.col(own).alias("left"),
            F.col(other).alias("right"),
        )
        if name in others:
            found = differences(pairs).toDF(key, f"not_in_{name}", f"only_in_{name}", f"near_{name}")
        else:
            found = likeness(pairs).toDF(key, f"near_{name}")
        compared = compared.join(found, key)
    return compared
