"""Small mergeable summaries that answer questions about any period without reading its orders again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import month_start, utc_date, utc_month

#: Size of the quantile sketches: ranks are off by well under 1%.
QUANTILE_SIZE = 800
#: Logarithm of the size of the customer sketches: counts are off by about half a percent.
CUSTOMER_SIZE = 15


def daily_order_values(orders: DataFrame) -> DataFrame:
    """A quantile sketch (KLL) of the order values of every UTC day."""
    valued = orders.where("revenue is not null and order_timestamp is not null")
    return valued.groupBy(utc_date("order_timestamp").alias("day")).agg(
        F.kll_sketch_agg_double("revenue", F.lit(QUANTILE_SIZE)).alias("order_values")
    )


def order_value_quantiles(daily: DataFrame, fractions: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Order values at the given fractions of every month and year, from the daily sketches alone.

    ``order_rows`` is exact. ``order_value`` is one of the period's values; its rank is within 1% of the fraction.
    """
    periods = F.array(
        F.struct(F.lit("month").alias("period_type"), month_start("day").alias("period_start")),
        F.struct(F.lit("year").alias("period_type"), F.trunc("day", "year").alias("period_start")),
    )
    merged = daily.select("order_values", F.inline(periods)).groupBy("period_type", "period_start").agg(
        F.kll_merge_agg_double("order_values", F.lit(QUANTILE_SIZE)).alias("merged")
    )
    values = [
        F.struct(F.lit(float(f)).alias("fraction"), F.kll_sketch_get_quantile_double("merged", F.lit(float(f))).alias("value"))
        for f in fractions
    ]
    counted = merged.select("period_type", "period_start", F.kll_sketch_get_n_double("merged").alias("order_rows"), F.inline(F.array(*values)))
    return counted.select("period_type", "period_start", "fraction", "order_rows", F.col("value").alias("order_value"))


def monthly_channel_customers(orders: DataFrame) -> DataFrame:
    """A sketch (theta) of the customers of every UTC month and channel."""
    known = orders.select(
        utc_month("order_timestamp").alias("month"), F.lower(F.trim("channel")).alias("channel"), "customer_id"
    ).where("month is not null and channel <> '' and customer_id is not null")
    return known.groupBy("month", "channel").agg(F.theta_sketch_agg("customer_id", F.lit(CUSTOMER_SIZE)).alias("customers"))


def channel_customer_overlap(monthly: DataFrame) -> DataFrame:
    """Customers of each two channels in each year, and those they share, from the monthly sketches alone."""
    yearly = monthly.groupBy(F.year("month").cast("long").alias("year"), "channel").agg(
        F.theta_union_agg("customers", F.lit(CUSTOMER_SIZE)).alias("customers")
    )
    a, b = (yearly.select("year", F.col("channel").alias(f"channel_{s}"), F.col("customers").alias(f"of_{s}")) for s in "ab")
    count = {s: F.theta_sketch_estimate(f"of_{s}").cast("double").alias(f"customers_{s}") for s in "ab"}
    both = F.theta_sketch_estimate(F.theta_intersection("of_a", "of_b")).cast("double").alias("customers_both")
    return a.join(b, "year").where("channel_a < channel_b").select("year", "channel_a", "channel_b", count["a"], count["b"], both)
