"""What ad spend adds to store revenue, on its own day and later, and whether its sources agree."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import exact_sum, month_start, utc_date
from storelens.operators.quality import union_all

PLATFORMS = ("bing", "facebook", "google_ads", "pinterest")
DECAYS = tuple(k / 10 for k in range(10))


def _carried(spend: np.ndarray, decay: float) -> np.ndarray:
    """Each day's spend plus what is left of the days before."""
    carried = np.zeros_like(spend)
    for day in range(len(spend)):
        carried[day] = spend[day] + (decay * carried[day - 1] if day else 0)
    return carried


def _without_level(values: np.ndarray, months: np.ndarray) -> np.ndarray:
    """Values less the mean of their month, which stands for one free level per month."""
    return values - np.stack([values[months == month].mean(axis=0) for month in months])


def fitted_effects(revenue: np.ndarray, spend: np.ndarray, months: np.ndarray) -> tuple[float, np.ndarray | None]:
    """The decay with the smallest squared error and each platform's effect there; no effects if several fit as well."""
    best = None
    for decay in DECAYS:
        x, y = _without_level(_carried(spend, decay), months), _without_level(revenue, months)
        scale = np.abs(x).max(axis=0, initial=0)
        scaled = x / np.where(scale > 0, scale, 1)
        effects, _, rank, _ = np.linalg.lstsq(scaled, y, rcond=1e-10)
        error = float(((y - scaled @ effects) ** 2).sum())
        if best is None or error < best[0] * (1 - 1e-12):
            best = (error, decay, effects / np.where(scale > 0, scale, 1) if rank == x.shape[1] else None)
    return best[1], best[2]


def spend_carryover(
    orders: DataFrame, spend: DataFrame, first: str = "2019-01-01", last: str = "2020-12-31", platforms: tuple[str, ...] = PLATFORMS
) -> DataFrame:
    """Store revenue added by a dollar of ad spend per platform, the same day and in all.

    Spend works on with a ``decay`` from day to day that all platforms share. Spark sums revenue and spend
    per day; the regression then runs over the days of the period, with a level of its own for
    every month. A platform without spend has NULL effects, and so have all if the best effects are not unique.
    """
    days = orders.sparkSession.sql(f"select explode(sequence(date'{first}', date'{last}')) as day")
    sales = orders.groupBy(utc_date("order_timestamp").alias("day")).agg(exact_sum("revenue").alias("revenue"))
    sums = [exact_sum(F.when(F.col("platform") == p, F.col("spend"))).alias(f"spend_{k}") for k, p in enumerate(platforms)]
    costs = spend.groupBy(F.col("spend_date").alias("day")).agg(*sums)
    daily = days.join(sales, "day", "left").join(costs, "day", "left").na.fill(0).orderBy("day").toPandas()
    months = np.array([f"{day:%Y-%m}" for day in daily["day"]])
    spent = daily[[f"spend_{k}" for k in range(len(platforms))]].to_numpy(float)
    used = np.flatnonzero((spent != 0).any(axis=0))
    decay, effects = fitted_effects(daily["revenue"].to_numpy(float), spent[:, used], months)
    rows = []
    for k, platform in enumerate(platforms):
        effect = float(effects[list(used).index(k)]) if effects is not None and k in used else None
        rows.append((platform, float(spent[:, k].sum()), decay, effect, None if effect is None else effect / (1 - decay)))
    schema = "platform string, total_spend double, decay double, same_day_effect double, total_effect double"
    return orders.sparkSession.createDataFrame(rows, schema)


#: Reports of each platform by table: (date column, amount column, the figure that the amounts add to).
PLATFORM_REPORTS = {
    "facebook": {
        "social_adset_monthly": ("date", "amount_spent_usd", "monthly"),
        "social_campaign_daily": ("reporting_starts", "amount_spent_usd", "daily"),
        "social_account_daily": ("reporting_starts", "amount_spent_usd", "daily"),
    },
    "google_ads": {
        "search_keyword_monthly": ("month", "cost", "monthly"),
        "shopping_product_monthly": ("month", "cost", "monthly"),
    },
}


def ad_spend_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The daily spend feed beside the platforms' own monthly and daily reports, per platform and month.

    ``tables`` are raw tables by name. A month appears if any source has a row in it; rows without a date form a
    NULL month. A source without an amount in a month gives NULL, and so does a difference from it.
    """
    feed = tables["ad_spend_daily"].where(F.col("platform").isin(*PLATFORM_REPORTS))
    amounts = [feed.select("platform", month_start("date").alias("report_month"), F.lit("feed").alias("source"), F.col("spend").alias("amount"))]
    for platform, reports in PLATFORM_REPORTS.items():
        for table, (date, amount, source) in reports.items():
            amounts.append(
                tables[table].select(
                    F.lit(platform).alias("platform"),
                    month_start(date).alias("report_month"),
                    F.lit(source).alias("source"),
                    F.col(amount).alias("amount"),
                )
            )

    def spend(source: str) -> Column:
        return exact_sum(F.when(F.col("source") == source, F.col("amount")))

    difference = F.col("feed_spend") - F.col("monthly_report_spend")
    return (
        union_all(amounts)
        .groupBy("platform", "report_month")
        .agg(
            spend("feed").alias("feed_spend"),
            spend("monthly").alias("monthly_report_spend"),
            spend("daily").alias("daily_report_spend"),
        )
        .withColumn("difference", difference)
        .withColumn("difference_share", F.try_divide("difference", "monthly_report_spend"))
    )
