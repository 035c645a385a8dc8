"""Stable assignment of rows to shards by jump consistent hashing.

The shard of a row depends on its key and the number of shards alone. When a
shard is appended, only the rows that move into the new shard change place, and
no ring or range table has to be kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import written


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each 64-bit key.

    Every key jumps forward through the shard numbers, with jumps drawn from a
    generator seeded by the key; its last landing place below ``shards`` counts.
    """
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.ones(len(state), bool)
    while moving.any():
        place[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((place[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = ahead < shards
    return place


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key of any type; NULL keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return place(F.xxhash64(key))


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` to each row.

    Slots number the rows of a shard from 0 without gaps. Rows are counted per
    shard and input partition first, so a slot needs no sort of a whole shard, and
    one key that holds many rows is numbered by as many tasks as read it. Repeated
    rows get a slot each. Columns named like the three new ones are replaced.
    Pass narrow rows: they are written once to keep the numbering stable.
    """
    placed = written(
        rows.drop("shard", "grown_shard", "slot")
        .withColumn("shard", shard_of(key, shards))
        .withColumn("grown_shard", shard_of(key, shards + 1))
        .withColumn("__row", F.monotonically_increasing_id()),
        "shards",
    ).withColumn("__part", F.shiftright("__row", 33))
    parts = ["shard", "__part"]
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        placed.groupBy(parts)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(*parts, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__base"))
    )
    rank = F.row_number().over(Window.partitionBy(parts).orderBy("__row"))
    return (
        placed.withColumn("__rank", rank - 1)
        .join(bases, parts)
        .withColumn("slot", F.col("__base") + F.col("__rank"))
        .drop("__row", "__part", "__base", "__rank")
    )
