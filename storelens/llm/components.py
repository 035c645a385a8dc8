"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import written


def _pairs(*columns: tuple[str, str]) -> Column:
    """A row (x, y) for each pair of columns."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("x"), F.col(b).alias("y")) for a, b in columns]))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node it is connected with.

    Each step hangs a node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until every component is a star. The number of steps grows with the logarithm of
    the component's length. A node with very many neighbours is reduced map-side and
    its join is split by adaptive execution. Nodes without links do not appear, roots do.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    state = _state(edges)
    while state[0]:
        both = edges.select(_pairs(("node", "root"), ("root", "node")))
        least = both.groupBy("x").agg(F.least(F.min("y"), "x").alias("low"))
        large = both.join(least, "x").where("y > x").select(F.col("y").alias("x"), F.col("low").alias("y")).distinct()
        lower = large.groupBy("x").agg(F.min("y").alias("low"))
        small = large.join(lower, "x").select(_pairs(("x", "low"), ("y", "low"))).toDF("node", "root")
        edges = written(small.where("node <> root").distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return written(edges.unionByName(roots), "components")
