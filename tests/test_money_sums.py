"""Totals of doubles hold every value, worked out by hand."""

import math

from pyspark.sql import functions as F

from storelens.functions.columns import exact_sum, ratio


def _total(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0]


def test_small_large_and_odd_values_reach_the_total(spark):
    assert _total(spark, [1e-7, 1e-7]) == 2e-7
    assert _total(spark, [1e33, 1.5]) == 1e33
    assert _total(spark, [6e31, 6e31]) == 1.2e32
    assert _total(spark, [9e21] * 3) == 2.7e22
    assert math.isnan(_total(spark, [1.0, math.nan]))
    assert _total(spark, [1.0, math.inf]) == math.inf
    assert _total(spark, [None, None]) is None
    assert _total(spark, [None, 2.5]) == 2.5


def test_ties_round_the_same_for_any_order(spark):
    values = [0.1] * 10 + [0.25, 0.005, -0.13]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for parts in (1, 3, 7):
        total = rows.repartition(parts).agg(exact_sum("v").alias("v"))
        assert total.select("v", ratio("v", F.lit(1))).first() == (1.125, 1.13)
