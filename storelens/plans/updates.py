"""Marts kept up to date with corrected order exports, without rebuilding them.

An export is compared with the one applied before as a multiset of whole rows. Only customers and
days with a changed row are computed again; all other mart rows are copied. Every table is replaced
as a whole new version, the export last: if an update stops half-way, the marts stay readable and
the next update finds the same changes again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import utc_date
from storelens.operators import customers, orders as order_models, staging
from storelens.sources import storage
from storelens.sources.raw import RawTables


def changed_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows whose number of copies differs, with ``rows_added`` and ``rows_removed``; NULL equals NULL."""
    columns = later.columns
    both = later.withColumn("_copies", F.lit(1)).unionByName(earlier.select(columns).withColumn("_copies", F.lit(-1)))
    copies = both.groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    return copies.select(
        *columns, F.greatest("_copies", F.lit(0)).alias("rows_added"), F.greatest(-F.col("_copies"), F.lit(0)).alias("rows_removed")
    )


def _updated(mart: DataFrame, fresh: DataFrame, key: str, changed: DataFrame) -> DataFrame:
    """The mart's rows with unchanged keys, and the fresh rows."""
    changed = changed.select(F.col(key).alias("_changed"))
    return mart.join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_anti").unionByName(fresh)


def _of(rows: DataFrame, key: Column, changed: DataFrame, name: str) -> DataFrame:
    return rows.join(changed.select(F.col(name).alias("_changed")), key.eqNullSafe(F.col("_changed")), "left_semi")


def apply_export(export: DataFrame, root: str) -> DataFrame:
    """Bring ``daily_revenue`` and ``customer_dimension`` below ``root`` up to date with an export of all orders.

    The first export builds both. Returns the changed rows per customer: ``customer_id``, ``rows_added``,
    ``rows_removed``; a second update with the same export returns none.
    """
    spark = export.sparkSession
    tables = {name: os.path.join(root, name) for name in ("orders", "customer_dimension", "daily_revenue", "changes")}
    first = not storage.table_exists(spark, tables["orders"])
    earlier = export.where("false") if first else storage.read_table(spark, tables["orders"])
    narrow = changed_rows(earlier, export).select("customer_id", "timestamp", "rows_added", "rows_removed")
    changes = storage.read_version(spark, storage.replace_table(narrow, tables["changes"]))
    sums = [F.sum(c).alias(c) for c in ("rows_added", "rows_removed")]
    by_customer = changes.groupBy("customer_id").agg(*sums)
    days = changes.select(utc_date("timestamp").alias("order_date")).distinct()

    staged = staging.stage_orders(export)
    of_customers = staged if first else _of(staged, F.col("customer_id"), by_customer, "customer_id")
    of_days = staged if first else _of(staged, utc_date("order_timestamp"), days, "order_date")
    dimension = customers.customer_dimension(customers.customer_lifetime(of_customers))
    revenue = order_models.daily_revenue(of_days)
    if not first:
        dimension = _updated(storage.read_table(spark, tables["customer_dimension"]), dimension, "customer_id", by_customer)
        revenue = _updated(storage.read_table(spark, tables["daily_revenue"]), revenue, "order_date", days)
    storage.replace_table(dimension, tables["customer_dimension"])
    storage.replace_table(revenue, tables["daily_revenue"])
    storage.replace_table(export, tables["orders"])
    return by_customer


def incremental_marts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the marts from all orders, then apply the core-commerce export as a correction.

    Returns the updated customer dimension with the number of each customer's order rows that only the
    new and only the earlier export has.
    """
    root = target if target is not None else storage.scoped_dir(spark, "incremental", source_dir)
    raw = RawTables(spark, source_dir)
    apply_export(raw.get("shop_orders"), root)
    changes = apply_export(raw.get("shop_orders_core"), root).withColumnRenamed("customer_id", "_customer")
    dimension = storage.read_table(spark, os.path.join(root, "customer_dimension"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_added", "rows_removed")]
    return dimension.join(changes, F.col("customer_id").eqNullSafe(F.col("_customer")), "left").select(*dimension.columns, *counts)
