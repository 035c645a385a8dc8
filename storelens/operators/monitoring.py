"""Monitoring of daily feeds: days with unusually few or many rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.quality import DEFAULT_DATE_RANGES, as_date, union_all

#: Feeds that deliver rows for every day.
DAILY_FEEDS = (
    "shop_orders",
    "shop_orders_core",
    "shop_order_lines",
    "social_campaign_daily",
    "social_account_daily",
    "ad_spend_daily",
)


def daily_row_counts(table: DataFrame, column: str, first: str, last: str) -> DataFrame:
    """Rows per UTC date of ``column`` for every day from ``first`` to ``last``, 0 where there are none."""
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    counts = (
        table.select(as_date(table, column).alias("report_date"))
        .where(F.col("report_date").between(first, last))
        .groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    days = table.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("report_date"))
    return days.join(counts, "report_date", "left").select(
        "report_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count")
    )


def monitor_daily_volume(
    tables: Mapping[str, DataFrame],
    periods: Mapping[str, tuple[str, str, str]] = DEFAULT_DATE_RANGES,
    window: int = 14,
    limit: float = 3.0,
) -> DataFrame:
    """Per feed and day: row count, mean of the ``window`` days before, score and status.

    The score is the difference from that mean in standard deviations of the same days.
    A day is an ANOMALY beyond ``limit`` deviations, or at any difference when
    the days before were all alike. The first ``window`` days are TRAINING. Rows without a date
    or outside the feed's period are not counted.
    """
    counts = union_all([
        daily_row_counts(df, *periods[name]).select(F.lit(name).alias("table_name"), "report_date", "row_count")
        for name, df in tables.items()
    ])
    in_order = Window.partitionBy("table_name").orderBy("report_date")
    before = in_order.rowsBetween(-window, -1)
    trained = F.row_number().over(in_order) > window
    expected, deviation = F.col("expected_rows"), F.col("deviation")
    score = (F.col("row_count") - expected) / F.nullif(deviation, F.lit(0.0))
    odd = F.when(deviation == 0, F.col("row_count") != expected).otherwise(F.abs("score") > limit)
    return (
        counts.withColumn("expected_rows", F.when(trained, F.avg("row_count").over(before)))
        .withColumn("deviation", F.when(trained, F.stddev_samp("row_count").over(before)))
        .withColumn("score", score)
        .withColumn(
            "status", F.when(expected.isNull(), "TRAINING").when(odd, "ANOMALY").otherwise("OK")
        )
        .select("table_name", "report_date", "row_count", "expected_rows", "score", "status")
    )
