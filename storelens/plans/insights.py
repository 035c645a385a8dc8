"""Customer and channel insights over a folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import attribution, demand, histories, retention, staging, summaries
from storelens.sources import storage
from storelens.sources.raw import RawTables


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_orders(RawTables(spark, source_dir).get("shop_orders_core"))


def repeat_purchase_scores(spark: SparkSession, source_dir: str, score_date: str = "2020-10-03") -> DataFrame:
    """Each customer's chance to order again within 90 days from ``score_date`` on."""
    return retention.repeat_purchase_scores(_orders(spark, source_dir), score_date)


def customer_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state each customer ordered from, by period."""
    return histories.customer_state_history(_orders(spark, source_dir))


def channel_return_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected further orders of a customer after an order through each channel."""
    return histories.channel_return_value(_orders(spark, source_dir))


def spend_carryover(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a dollar of ad spend adds to store revenue per platform, that day and later."""
    spend = staging.stage_ad_spend(RawTables(spark, source_dir).get("ad_spend_daily"))
    return attribution.spend_carryover(_orders(spark, source_dir), spend)


def ad_spend_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily spend feed against the platforms' own reports, per platform and month."""
    raw = RawTables(spark, source_dir)
    reports = [table for tables in attribution.PLATFORM_REPORTS.values() for table in tables]
    return attribution.ad_spend_reconciliation({name: raw.get(name) for name in ["ad_spend_daily", *reports]})


def product_demand_forecast(spark: SparkSession, source_dir: str, forecast_date: str = "2020-10-05") -> DataFrame:
    """Weekly units of each product for twelve weeks from ``forecast_date`` on, beside their forecast."""
    return demand.product_demand_forecast(RawTables(spark, source_dir).get("shop_order_lines"), forecast_date)


def _stored(spark: SparkSession, source_dir: str, target: str | None, name: str, summary: DataFrame) -> DataFrame:
    root = target if target is not None else storage.scoped_dir(spark, "summaries", source_dir)
    return storage.read_version(spark, storage.replace_table(summary, os.path.join(root, name)))


def order_value_quantiles(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store a summary of the order values of each day, and answer months and years from these."""
    daily = summaries.daily_order_values(_orders(spark, source_dir))
    return summaries.order_value_quantiles(_stored(spark, source_dir, target, "daily_order_values", daily))


def channel_customer_overlap(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store a summary of the customers of each month and channel, and answer years from these."""
    monthly = summaries.monthly_channel_customers(_orders(spark, source_dir))
    return summaries.channel_customer_overlap(_stored(spark, source_dir, target, "monthly_channel_customers", monthly))
