"""Demand forecasts: hand-worked rows, no look ahead, and the error on weeks that were held out."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.operators import demand
from storelens.plans import insights
from tests.frames import d, raw, ts


def _lines(spark, rows):
    keys = ("normalized_sku", "timestamp", "quantity")
    return raw(spark, "shop_order_lines", [dict(zip(keys, row)) for row in rows])


def test_level_of_recent_weeks(spark):
    lines = _lines(spark, [
        ("a", ts("2020-10-04 23:59:59"), 4), ("a", ts("2020-09-25 00:00:00"), 2), ("a", ts("2020-09-25 00:00:00"), None),
        ("a", ts("2020-10-05 00:00:00"), 7), ("a", ts("2020-10-12 00:00:00"), 1), ("a", ts("2020-10-19 00:00:00"), 9),
        ("late", ts("2020-10-05 00:00:00"), 5), (None, ts("2020-10-01 00:00:00"), 5), ("b", None, 5),
        ("returned", ts("2020-10-01 00:00:00"), -3),
    ])
    found = demand.product_demand_forecast(lines, "2020-10-05", weeks=2).orderBy("product", "week_start").collect()
    assert [tuple(row) for row in found] == [
        ("a", d("2020-10-05"), 7, 3.0), ("a", d("2020-10-12"), 1, 3.0),
        ("returned", d("2020-10-05"), 0, 0.0), ("returned", d("2020-10-12"), 0, 0.0),
    ]


def test_season_of_last_year(spark):
    """Last year sold 100 units a week, then 300 in the first week of the season and none in the second."""
    weeks = [ts("2019-07-08 12:00:00") + dt.timedelta(weeks=k) for k in range(13)]
    before = [*[("old", week, 100) for week in weeks], ("old", ts("2019-10-07 00:00:00"), 300)]
    lines = _lines(spark, [*before, ("new", ts("2020-09-29 00:00:00"), 10)])
    found = demand.product_demand_forecast(lines, "2020-10-05", weeks=2).where("product = 'new'").orderBy("week_start").collect()
    assert [row.forecast_units for row in found] == [10 * 400 / 200, 10 * 100 / 200]


def test_later_lines_change_no_forecast(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/shop_order_lines.parquet")
    both = [
        demand.product_demand_forecast(rows).select("product", "week_start", "forecast_units").orderBy("product", "week_start").collect()
        for rows in (lines, lines.where(F.col("timestamp") < "2020-10-05"))
    ]
    assert both[0] == both[1] and len(both[0]) % 12 == 0


def test_error_is_a_quarter_below_repeating_the_last_week(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    last = (
        spark.read.parquet(f"{folder}/shop_order_lines.parquet")
        .where("timestamp >= '2020-09-28' and timestamp < '2020-10-05'")
        .groupBy(F.col("normalized_sku").alias("product"))
        .agg(F.sum("quantity").alias("last"))
    )
    forecast, repeated = (
        insights.product_demand_forecast(spark, folder)
        .join(last, "product", "left")
        .agg(F.sum(F.abs(F.col("forecast_units") - F.col("units"))), F.sum(F.abs(F.coalesce("last", F.lit(0)) - F.col("units"))))
        .first()
    )
    assert forecast <= 0.75 * repeated


def test_empty_table_and_long_horizon(spark):
    assert demand.product_demand_forecast(_lines(spark, [])).count() == 0
    with pytest.raises(ValueError):
        demand.product_demand_forecast(_lines(spark, []), weeks=53)
