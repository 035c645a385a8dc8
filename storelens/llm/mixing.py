"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixture over its
present share. A document occurs as often as a Poisson draw with that mean says. The
draw inverts the distribution function at a hash of the document, so a rerun, or a task
repeated after a lost executor, draws the same number without any shared state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import broadcast_if_small, written

#: Exponent of the default targets: 1 keeps the present shares, 0 makes all sources equal.
FLATTENING = 0.7


def source_rates(docs: DataFrame, targets: dict[str, float] | None, epochs: float) -> DataFrame:
    """Mean repetition rate of every source, measured in bytes of text.

    Without ``targets``, a source's weight is its size to the power ``FLATTENING``,
    which raises small sources. With ``targets``, sources not named get weight 0. The
    mixture has ``epochs`` times the bytes of the input on average.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    if targets is None:
        weight = F.pow("size", F.lit(FLATTENING))
    else:
        pairs = [F.lit(x) for pair in targets.items() for x in pair]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")] if pairs else F.lit(0.0), F.lit(0.0))
    weighed = written(sizes.withColumn("weight", weight.cast("double")), "mixing")
    size, weight = weighed.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * size / weight if weight else 0.0
    return weighed.select("source", (scale * F.col("weight") / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... up to a negligible rest.

    Terms are built from logarithms, which do not underflow at large rates.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    begin = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))

    def step(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate / k)
        return F.struct(
            log.alias("log"),
            F.concat(so_far["steps"], F.array(F.element_at(so_far["steps"], -1) + F.exp(log))).alias("steps"),
        )

    steps = F.aggregate(F.sequence(F.lit(1), most), begin, step)["steps"]
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def mix_sources(
    docs: DataFrame, targets: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 17
) -> DataFrame:
    """Repeat documents by their source's rate and shuffle the copies globally.

    The columns of ``docs`` are kept and ``copy`` (from 1) is added, replacing a column
    of that name. Documents without a source form a source of their own. Rows with equal
    id and text are drawn alike. Each output partition is a random part of the mixture
    in random order, whatever the size of a source.
    """
    steps = broadcast_if_small(
        source_rates(docs, targets, epochs).select(
            F.col("source").alias("__source"), poisson_steps(F.col("rate")).alias("__steps")
        ),
        rows=100_000,
    )
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0**53)
    drawn = docs.drop("copy").withColumn("__chance", chance).join(steps, F.col("source").eqNullSafe(F.col("__source")))
    times = F.size(F.filter("__steps", lambda step: step <= F.col("__chance")))
    return (
        drawn.withColumn("__times", times)
        .drop("__source", "__steps", "__chance")
        .where("__times > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
        .withColumn("__place", F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy"))
        .repartition("__place")
        .sortWithinPartitions("__place")
        .drop("__times", "__place")
    )
