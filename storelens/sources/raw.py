"""Scans of the raw exports stored as Parquet, one folder holding all tables.

A scan declares the schema instead of inferring it, so Spark reads only the
footers it needs and the columns a query uses (column pruning reaches the
Parquet reader). Filters written later in a plan are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.schemas import schema_of
from storelens.sources.storage import read_table


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Location of one stored table inside a folder of tables."""
    return os.path.join(folder, f"{table}.{fmt}")


def scan_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table (or ``product_map``) with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(folder, table))


class RawTables:
    """Lazy accessor for the raw tables of one folder: ``RawTables(spark, path).shop_orders``.

    ``layout="files"`` reads ``<folder>/<name>.parquet``; ``layout="versioned"``
    reads the newest complete version of ``<folder>/<name>`` as written by the
    load job (month-partitioned tables come back with their declared columns).
    """

    def __init__(self, spark: SparkSession, folder: str, layout: str = "files"):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self._scans: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self.get(table)

    def get(self, table: str) -> DataFrame:
        """The table's scan; one scan object per table, shared by every model that reads it."""
        if table not in self._scans:
            self._scans[table] = self._scan(table)
        return self._scans[table]

    def _scan(self, table: str) -> DataFrame:
        if self.layout == "versioned":
            schema = schema_of(table)
            df = read_table(self.spark, os.path.join(self.folder, table), schema)
            return df.select(*[f.name for f in schema.fields])
        return scan_source(self.spark, self.folder, table)
