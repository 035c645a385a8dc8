"""Declared data tests on models: not-null, unique, accepted values, relationships.

Each test returns one row ``(test_name, table_name, column_name, failures,
status)``. Not-null tests of one model fold into one aggregate. Uniqueness and
relationship tests aggregate per value on the map side before shuffling, so a
value held by a third of all rows costs one row per map task, not a hot
reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import count_if

TEST_COLUMNS = ("test_name", "table_name", "column_name", "failures", "status")


def _row(frame: DataFrame, test: str, table: str, column: str, failures: Column) -> DataFrame:
    return frame.select(
        F.lit(test).alias("test_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
        F.when(failures == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def expect_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows where each column is NULL; one scan for all columns of the model."""
    agg = df.agg(*[count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    return union_all([_row(agg, "not_null", table, c, F.col(f"_n{i}")) for i, c in enumerate(columns)])


def expect_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values occurring on more than one row."""
    dups = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("f"))
    )
    return _row(dups, "unique", table, column, F.col("f"))


def expect_accepted_values(
    df: DataFrame,
    table: str,
    column: str,
    values: Sequence[str] | DataFrame,
    where: Column | None = None,
) -> DataFrame:
    """Distinct non-NULL values outside an allowed list, after an optional row filter.

    ``values`` is a list, or a DataFrame whose first column holds the allowed
    values (for a list that lives in a table, such as the lookup's families).
    """
    rows = df if where is None else df.where(where)
    present = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("v")).distinct()
    if isinstance(values, DataFrame):
        allowed = values.select(F.col(values.columns[0]).alias("v")).where(F.col("v").isNotNull()).distinct()
        outside = present.join(allowed, "v", "left_anti")
    else:
        outside = present.where(~F.col("v").isin(list(values)))
    return _row(outside.agg(F.count(F.lit(1)).alias("f")), "accepted_values", table, column, F.col("f"))


def expect_relationship(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows (repeats counted) whose non-NULL key equals no parent key."""
    keys = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("k"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias("k")).where(F.col("k").isNotNull()).distinct()
    missing = keys.join(parents, "k", "left_anti").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("f"))
    return _row(missing, "relationships", table, column, F.col("f"))


def not_null_suite(models: Mapping[str, DataFrame], pairs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Not-null tests of several models, one aggregate per model."""
    return union_all([expect_not_null(models[t], t, cols) for t, cols in pairs.items()])
