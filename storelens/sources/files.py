"""Typed readers for raw exports delivered as CSV files or Parquet.

Exports are read against their declared schema, never inferred. A value that
does not parse as its declared type fails the read (``FAILFAST``); because
Spark's CSV parser only parses the columns a query uses, a load writes every
column, which forces every value through the parser.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storelens.sources.schemas import schema_of


#: What the parser puts in place of an empty field, so that quoted empty text is not taken for NULL.
NO_VALUE = "\u0000no value\u0000"


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV with one header row against a declared, all-nullable schema.

    Quoted fields may hold commas and doubled quotes. Empty fields are NULL, quoted
    empty fields are empty text. Times without an offset are UTC in any session.
    ``multiline`` allows line breaks inside quoted fields but stops Spark from
    splitting a file across tasks, so it is off unless asked for.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("emptyValue", "")
        .option("multiLine", multiline)
        .option("enforceSchema", False)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export (``csv`` or ``parquet``) with its declared schema."""
    schema = schema_of(table)
    if fmt == "csv":
        return read_typed_csv(spark, path, schema, multiline=True)
    return spark.read.schema(schema).parquet(path)


def empty_as_null(lookup: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """A lookup with its column types, empty values turned into NULL."""
    return lookup.select(*[
        F.nullif(F.col(c).cast("string"), F.lit("")).cast(column_types.get(c, "string")).alias(c)
        for c in lookup.columns
    ])


def read_lookup(
    spark: SparkSession, path: str, column_types: Mapping[str, str], fmt: str = "csv"
) -> DataFrame:
    """Read a lookup file whose columns are text except for per-column type overrides.

    CSV is read as text and cast column by column, so an override names only
    the columns that are not text. Empty values become NULL in either format.
    """
    if fmt != "csv":
        return empty_as_null(spark.read.parquet(path), column_types)
    header = spark.read.option("header", True).csv(path).columns
    text = StructType([StructField(c, StringType()) for c in header])
    return empty_as_null(read_typed_csv(spark, path, text), column_types)


#: Type overrides of the product lookup; every other column is text.
PRODUCT_LOOKUP_TYPES = {"pack_size_months": "bigint", "is_bundle": "boolean", "active": "boolean"}
