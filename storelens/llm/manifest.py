"""A manifest that proves which rows a dataset holds, as trees of hashes.

Each row is hashed to a leaf. The leaves of a group, in order, form a tree in which every run of
``fanout`` nodes is hashed into one, up to the group's subroot; the subroots form the tree of the
root. A row's proof holds the siblings on its way up: with them alone, anyone who knows the root can
tell whether the row is unchanged.

Conditional aggregates spread the children of a node into one column for each of their places.
All columns together are hashed to the node, and all but a child's own are its siblings. Subtrees
of up to ``BLOCK`` leaves are built inside one partition, so each shuffle adds about ten levels to
the trees, and no task sees more of a group than its own subtrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import broadcast_if_small, written

#: Most nodes whose common subtree is built inside one partition.
BLOCK = 1024


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's values in lower-case hex: each as its length in bytes, ``:`` and text; NULL as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf leads to by its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings(proof: str | Column) -> Column:
    """All sibling digests of a proof as one text, level by level from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Build ``levels`` levels above the nodes: adds their ``__block``, its ``__top`` node and the ``__proof`` up to it."""
    place, size, top = F.col("__place"), F.col("__size"), F.col("__top")
    none = F.array().cast("array<struct<before:string,after:string>>")
    # Partitioned by whole subtrees, so that none of the windows below shuffles again.
    blocks = nodes.withColumn("__block", F.floor(place / fanout**levels)).repartition("__tree", "__block")
    rows = blocks.withColumnRenamed("__node", "__top").withColumn("__proof", none)
    for level in range(levels):
        slot = F.floor(place / fanout**level) % fanout
        family = Window.partitionBy("__tree", "__block", F.floor(place / fanout ** (level + 1)))
        names = [f"__child{k}" for k in range(fanout)]
        rows = rows.withColumns({name: F.max(F.when(slot == k, top)).over(family) for k, name in enumerate(names)})
        before = F.concat_ws("", *[F.when(slot > k, F.col(name)) for k, name in enumerate(names)])
        after = F.concat_ws("", *[F.when(slot < k, F.col(name)) for k, name in enumerate(names)])
        grows = size > fanout**level  # else the tree has reached its root
        run = F.array(F.struct(before.alias("before"), after.alias("after")))
        rows = rows.withColumns({
            "__proof": F.when(grows, F.concat("__proof", run)).otherwise(F.col("__proof")),
            "__top": F.when(grows, F.sha2(F.concat_ws("", *names), 256)).otherwise(top),
        }).drop(*names)
    return rows


def _proven(nodes: DataFrame, fanout: int, largest: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their ``__proof`` up to the ``__root`` of their tree, and (tree, root) of every tree.

    ``nodes`` has ``__tree``, ``__place`` (from 0), ``__size`` (nodes of the tree) and ``__node``;
    ``largest`` is the greatest size.
    """
    levels, span = 1, fanout
    while span < largest and span * fanout <= BLOCK:
        levels, span = levels + 1, span * fanout
    rows = written(_climb(nodes, fanout, levels), "manifest")
    if largest <= span:
        rows = rows.withColumnRenamed("__top", "__root").drop("__block")
        return rows, rows.where("__place = 0").select("__tree", "__root")
    tops = written(
        rows.where(F.col("__place") % span == 0).select(
            "__tree",
            F.col("__block").alias("__place"),
            F.ceil(F.col("__size") / span).alias("__size"),
            F.col("__top").alias("__node"),
        ),
        "manifest",
    )
    above, roots = _proven(tops, fanout, -(-largest // span))
    above = above.select("__tree", F.col("__place").alias("__block"), F.col("__proof").alias("__rest"), "__root")
    joined = rows.drop("__top").join(above, ["__tree", "__block"])
    return joined.withColumn("__proof", F.concat("__proof", "__rest")).drop("__rest", "__block"), roots


def _placed(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Number the groups in order, and the rows of each by ascending key, without sorting a group in one task."""
    order = [group, key, leaf]
    ordered = written(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id()),
        "manifest",
    )
    ordered = ordered.withColumn("__part", F.shiftright("__row", 33))
    of_group = Window.partitionBy("__group")
    parts = (
        ordered.groupBy(F.col(group).alias("__group"), F.col("__part").alias("__range"))
        .agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows"))
        .select(
            "__group",
            "__range",
            (F.coalesce(F.sum("__rows").over(of_group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
             - F.col("__first")).alias("__shift"),
            F.sum("__rows").over(of_group).alias("__size"),
            (F.dense_rank().over(Window.orderBy("__group")) - 1).cast("long").alias("__tree"),
        )
    )
    same = (F.col("__part") == F.col("__range")) & F.col(group).eqNullSafe(F.col("__group"))
    placed = ordered.join(broadcast_if_small(written(parts, "manifest")), same)
    return placed.withColumns({"__place": F.col("__row") + F.col("__shift"), "__node": F.col(leaf)}).drop(
        "__row", "__part", "__range", "__group", "__shift"
    )


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    Column ``leaf`` holds each row's digest (see ``row_digest``). The leaves of a group ascend by
    ``key``, NULL first, and those of one key by digest; groups ascend likewise, and NULL is a group.
    A group of one row has its leaf as subroot, a single subroot is the root. ``proof`` is an array with
    the digests ``before`` and ``after`` the node at each level that has any. Pass narrow rows: they are
    written once to keep their order. Columns named like the three new ones are replaced.
    """
    if fanout < 2:
        raise ValueError("a node needs room for two children")
    placed = _placed(rows.drop("subroot", "root", "proof"), group, key, leaf)
    trees, largest = placed.agg(F.max("__tree") + 1, F.max("__size")).first()
    grouped, subroots = _proven(placed, fanout, largest or 0)
    forest = subroots.select(
        F.lit(0).alias("__tree"), F.col("__tree").alias("__place"), F.lit(trees or 0).alias("__size"), F.col("__root").alias("__node")
    )
    above, _ = _proven(written(forest, "manifest"), fanout, trees or 0)
    above = above.select(F.col("__place").alias("__tree"), F.col("__proof").alias("__rest"), F.col("__root").alias("root"))
    above = broadcast_if_small(above, rows=10_000)
    joined = grouped.withColumnRenamed("__root", "subroot").join(above, "__tree")
    return joined.select(*placed.drop("__tree", "__place", "__size", "__node").columns, "subroot", "root", F.concat("__proof", "__rest").alias("proof"))
