"""Profiles of raw tables: how complete and varied each column is, and what range it spans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField, TimestampType

from storelens.functions.columns import exact_sum
from storelens.operators.quality import union_all

_MICROS_PER_DAY = 86_400_000_000


def _kind(field: StructField) -> str:
    kinds = {StringType: "text", NumericType: "number", DateType: "time", TimestampType: "time"}
    return next((kind for of_type, kind in kinds.items() if isinstance(field.dataType, of_type)), "other")


def _as_text(field: StructField) -> Column:
    """A value as text that differs exactly where the values differ; times as microseconds since 1970, UTC."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, DateType):
        value = F.unix_date(value).cast("bigint") * _MICROS_PER_DAY
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif field.dataType.typeName() in ("double", "float"):
        value = value + F.lit(0.0)  # -0.0 equals 0.0
    return value.cast("string")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table, columns without any value and empty tables included.

    ``row_count``, ``null_count`` and ``distinct_count`` (exact) are given for every column, ``blank_count``
    (empty or only spaces) for text, ``zero_count`` and ``min_number``, ``max_number``, ``mean_number`` for numbers,
    ``first_time`` and ``last_time`` for dates and timestamps; other figures are NULL.

    Each table is scanned once. Its rows are turned into (column, value) pairs that are counted before the
    shuffle, so a frequent value costs one row per task, and all figures follow from the distinct values.
    """
    values = union_all([
        df.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in df.schema])),
        )
        for name, df in tables.items()
    ])
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    number, time = F.col("value").try_cast("double"), F.col("value").try_cast("bigint")
    known = F.col("value").isNotNull()
    figures = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blanks"),
        F.sum(F.when(number == 0, F.col("n"))).alias("zeros"),
        F.min(number).alias("least"),
        F.max(number).alias("greatest"),
        (exact_sum(number * F.col("n")) / F.sum(F.when(known, F.col("n")))).alias("mean"),
        F.min(time).alias("first"),
        F.max(time).alias("last"),
    )
    spark = next(iter(tables.values())).sparkSession
    columns = [
        F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(_kind(f)).alias("kind"))
        for name, df in tables.items()
        for f in df.schema
    ]
    declared = spark.range(1).select(F.inline(F.array(*columns)))

    def count(figure: str) -> Column:
        return F.coalesce(figure, F.lit(0)).cast("bigint")

    def of(kind: str, figure: Column) -> Column:
        return F.when(F.col("kind") == kind, figure)

    return declared.join(figures, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        count("rows").alias("row_count"),
        count("nulls").alias("null_count"),
        count("distinct").alias("distinct_count"),
        of("text", count("blanks")).alias("blank_count"),
        of("number", count("zeros")).alias("zero_count"),
        of("number", F.col("least")).alias("min_number"),
        of("number", F.col("greatest")).alias("max_number"),
        of("number", F.col("mean")).alias("mean_number"),
        of("time", F.timestamp_micros("first")).alias("first_time"),
        of("time", F.timestamp_micros("last")).alias("last_time"),
    )
