"""Cross-channel monthly overview, month-over-month growth and retail facts.

The overview joins five monthly aggregates. Each is pre-aggregated to one row
per month before any join, so the joins are between tables of a few hundred
rows at most and never fan out; adaptive execution broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import exact_sum, month_start, pct, ratio, surrogate_key
from storelens.operators.customers import attach_new_customers


def ad_spend_by_month(ad_performance: DataFrame) -> DataFrame:
    """Monthly ad table summed per month, with per-platform spend (0 when absent)."""

    def spend_of(platform: str):
        return exact_sum(F.when(F.col("platform") == platform, F.col("cost")).otherwise(F.lit(0.0)))

    return ad_performance.groupBy("report_month").agg(
        exact_sum("cost").alias("total_ad_spend"),
        spend_of("facebook").alias("facebook_spend"),
        spend_of("google_ads_search").alias("google_search_spend"),
        spend_of("google_ads_shopping").alias("google_shopping_spend"),
        F.sum("impressions").alias("total_impressions"),
        exact_sum("conversions").alias("total_platform_conversions"),
        exact_sum("conversion_value").alias("total_platform_conversion_value"),
    )


def traffic_by_month(traffic: DataFrame) -> DataFrame:
    """Site users, sessions, revenue and transactions summed per month."""
    return traffic.groupBy("report_month").agg(
        F.sum("users").alias("ga_users"),
        F.sum("sessions").alias("ga_sessions"),
        exact_sum("revenue").alias("ga_revenue"),
        F.sum("transactions").alias("ga_transactions"),
    )


def retail_by_month(retail: DataFrame) -> DataFrame:
    """Retail dollars and units per month; a week belongs to the month it ends in."""
    return retail.groupBy(month_start("week_ending_date").alias("report_month")).agg(
        exact_sum("total_sales_ty_dollars").alias("retail_revenue"),
        exact_sum("total_sales_ty_units").alias("retail_units"),
    )


def channel_overview(
    monthly: DataFrame,
    ad_performance: DataFrame,
    traffic: DataFrame,
    retail: DataFrame,
    first_orders: DataFrame,
) -> DataFrame:
    """One row per month with orders: store, ads, traffic, retail, new customers and mixes.

    ``monthly`` is :func:`storelens.operators.orders.store_months` and
    ``first_orders`` :func:`storelens.operators.customers.first_orders_by_month`.
    Spend, traffic and retail of months without orders are dropped; a feed
    with no row for a month leaves its columns NULL.
    """
    store = attach_new_customers(monthly, first_orders).select(
        F.col("order_month").alias("report_month"),
        F.col("order_count").alias("shopify_order_count"),
        F.col("revenue").alias("shopify_revenue"),
        F.col("quantity").alias("shopify_quantity"),
        F.col("avg_order_value").alias("shopify_aov"),
        "new_customer_orders",
    )
    out = (
        store.join(ad_spend_by_month(ad_performance), "report_month", "left")
        .join(traffic_by_month(traffic), "report_month", "left")
        .join(retail_by_month(retail), "report_month", "left")
    )
    retail_or_zero = F.coalesce(F.col("retail_revenue"), F.lit(0.0))
    both = F.col("shopify_revenue") + retail_or_zero
    return out.select(
        surrogate_key("report_month").alias("monthly_channel_overview_key"),
        "report_month",
        "shopify_order_count",
        "shopify_revenue",
        "shopify_quantity",
        "shopify_aov",
        "total_ad_spend",
        "facebook_spend",
        "google_search_spend",
        "google_shopping_spend",
        "total_impressions",
        "total_platform_conversions",
        "total_platform_conversion_value",
        "ga_users",
        "ga_sessions",
        "ga_revenue",
        "ga_transactions",
        "retail_revenue",
        "retail_units",
        "new_customer_orders",
        ratio("shopify_revenue", "total_ad_spend").alias("blended_roas"),
        ratio("total_ad_spend", "new_customer_orders").alias("blended_cac"),
        pct("shopify_revenue", both).alias("shopify_revenue_mix_pct"),
        pct(retail_or_zero, both).alias("retail_revenue_mix_pct"),
    )


#: Measures compared month over month: (measure, prior column, change column).
GROWTH_MEASURES = (
    ("shopify_revenue", "prior_month_shopify_revenue", "shopify_revenue_mom_pct"),
    ("total_ad_spend", "prior_month_ad_spend", "ad_spend_mom_pct"),
    ("shopify_order_count", "prior_month_order_count", "order_count_mom_pct"),
    ("new_customer_orders", "prior_month_new_customers", "new_customers_mom_pct"),
    ("retail_revenue", "prior_month_retail_revenue", "retail_revenue_mom_pct"),
    ("ga_sessions", "prior_month_ga_sessions", "ga_sessions_mom_pct"),
)


def monthly_growth(overview: DataFrame) -> DataFrame:
    """Prior-row value and percentage change of six overview measures.

    "Prior" is the previous row by month, so a missing month is skipped. The
    window has no partition: its input is one row per month, so the single
    task it runs in handles a few hundred rows.
    """
    by_month = Window.orderBy(F.col("report_month").asc_nulls_first())
    cols = [surrogate_key("report_month").alias("monthly_growth_key"), F.col("report_month")]
    for measure, prior, change in GROWTH_MEASURES:
        prev = F.lag(measure).over(by_month)
        cols += [
            F.col(measure),
            prev.alias(prior),
            pct(F.col(measure) - prev, prev).alias(change),
        ]
    cols += [F.col("blended_roas"), F.col("blended_cac")]
    return overview.select(*cols)


def channel_mix_by_quarter(overview: DataFrame) -> DataFrame:
    """Quarterly roll-up of the channel overview: revenue, spend, new customers, ROAS, CAC, retail share.

    Ratios are recomputed from the quarter's sums (never averaged from months).
    """
    retail = F.coalesce(F.col("retail_revenue"), F.lit(0.0))
    agg = overview.groupBy(F.trunc("report_month", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("months_with_orders"),
        F.sum("shopify_order_count").alias("shopify_order_count"),
        exact_sum("shopify_revenue").alias("shopify_revenue"),
        exact_sum("total_ad_spend").alias("total_ad_spend"),
        exact_sum(retail).alias("retail_revenue"),
        F.sum("new_customer_orders").alias("new_customer_orders"),
    )
    both = F.col("shopify_revenue") + F.col("retail_revenue")
    return agg.select(
        surrogate_key("quarter_start").alias("channel_mix_quarter_key"),
        "quarter_start",
        "months_with_orders",
        "shopify_order_count",
        "shopify_revenue",
        "total_ad_spend",
        "retail_revenue",
        "new_customer_orders",
        ratio("shopify_revenue", "total_ad_spend").alias("blended_roas"),
        ratio("total_ad_spend", "new_customer_orders").alias("blended_cac"),
        pct("retail_revenue", both).alias("retail_revenue_mix_pct"),
    )


def retail_weekly_facts(retail: DataFrame) -> DataFrame:
    """Staged retail rows with a (week, UPC) key; change figures copied as given."""
    return retail.select(
        surrogate_key("week_ending_date", "upc").alias("retail_weekly_sales_key"), *retail.columns
    )
