"""Weekly demand per product, forecast from its recent sales and last year's season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import utc_date

#: Weeks that a product's present level, and last year's level of the whole store, are taken from.
LEVEL_WEEKS = 13
#: Units added to both sides of a seasonal factor, which keeps factors of a small store near 1.
PRIOR_UNITS = 100.0

_YEAR = 52


def _units(first: int, last: int) -> Column:
    """Units sold from one week to another, both included; week 0 starts on the forecast date."""
    return F.coalesce(F.sum(F.when(F.col("week").between(first, last), F.col("units"))), F.lit(0))


def _season(sales: DataFrame, weeks: int) -> DataFrame:
    """(week, factor): the store's units in the same week last year against those of the weeks before that season.

    The factor is 1 where the sales don't reach back that far.
    """
    start = -_YEAR - LEVEL_WEEKS
    level = _units(start, -_YEAR - 1) / LEVEL_WEEKS
    totals = sales.where("week < 0").agg(
        F.coalesce(F.min("week") <= start, F.lit(False)).alias("known"),
        level.alias("level"),
        F.array(*[F.struct(F.lit(k).alias("week"), _units(k - _YEAR, k - _YEAR).alias("then")) for k in range(weeks)]).alias("w"),
    )
    factor = (F.greatest("then", F.lit(0)) + PRIOR_UNITS) / (F.greatest("level", F.lit(0)) + PRIOR_UNITS)
    return totals.select("known", "level", F.inline("w")).select(
        "week", F.when(F.col("known"), factor).otherwise(1.0).alias("factor")
    )


def product_demand_forecast(items: DataFrame, forecast_date: str | dt.date = "2020-10-05", weeks: int = 12) -> DataFrame:
    """Units of each product sold before ``forecast_date`` in each of the ``weeks`` weeks from it on, with a forecast.

    ``items`` are raw order lines. The forecast is the product's weekly mean over the last quarter (since its first
    sale, for a newer product) times the store's seasonal factor of the week. Lines from ``forecast_date`` on only
    count as ``units``. Lines without a product or time are left out; a NULL quantity is 0.
    """
    if weeks > _YEAR:
        raise ValueError("the season of a week is known a year ahead at most")
    days = F.datediff(utc_date("timestamp"), F.lit(dt.date.fromisoformat(str(forecast_date))))
    sales = items.where("normalized_sku is not null and timestamp is not null").select(
        F.col("normalized_sku").alias("product"),
        F.floor(days / 7).cast("int").alias("week"),
        F.coalesce("quantity", F.lit(0)).alias("units"),
    )
    products = (
        sales.groupBy("product")
        .agg(
            F.min("week").alias("first"),
            _units(-LEVEL_WEEKS, -1).alias("recent"),
            F.array(*[F.struct(F.lit(k).alias("week"), _units(k, k).alias("units")) for k in range(weeks)]).alias("w"),
        )
        .where("first < 0")
        .select("product", (F.col("recent") / F.least(F.lit(LEVEL_WEEKS), -F.col("first"))).alias("level"), F.inline("w"))
    )
    return products.join(_season(sales, weeks), "week").select(
        "product",
        F.date_add(F.lit(dt.date.fromisoformat(str(forecast_date))), F.col("week") * 7).alias("week_start"),
        F.col("units").cast("bigint").alias("units"),
        F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("forecast_units"),
    )
