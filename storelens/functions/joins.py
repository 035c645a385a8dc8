"""Joins whose result keeps every row of the left side once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_unique(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join ``right`` (at most one row per non-NULL ``key``) onto ``left``.

    Only the key is looked at, so columns that nobody reads never leave the scan. A key
    that holds many rows, NULL among them, is left to adaptive execution, which splits
    its partition of the left side.
    """
    named = right.where(F.col(key).isNotNull()).withColumnRenamed(key, "_right_key")
    return left.join(named, left[key] == named["_right_key"], "left").drop("_right_key")
