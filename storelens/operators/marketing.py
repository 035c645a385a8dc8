"""Marketing models: social, search and shopping ads, ad spend and web traffic.

Inputs are staged frames. Every ratio is a ratio of sums, never a mean of
ratios, and is NULL where its denominator is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import exact_sum, month_start, ratio, surrogate_key

SOCIAL_DAILY_COLUMNS = (
    "report_date_start", "report_date_end", "campaign_name", "ad_set_budget", "ad_set_budget_type",
    "amount_spent_usd", "campaign_delivery", "reach", "impressions", "frequency",
    "website_purchases", "website_purchases_conversion_value", "website_purchase_roas",
    "link_clicks", "cost_per_purchase_usd", "cpm_usd",
)

#: Label given to account-level rows where campaign rows carry a campaign name.
ACCOUNT_ROW_CAMPAIGN = "account_level_aggregate"


def unify_social_daily(campaigns: DataFrame, account: DataFrame) -> DataFrame:
    """Stack campaign rows and account rows into one daily table tagged with their grain."""
    camp = campaigns.select(*SOCIAL_DAILY_COLUMNS, F.lit("campaign").alias("source_granularity"))
    acct = account.select(
        "report_date_start",
        "report_date_end",
        F.lit(ACCOUNT_ROW_CAMPAIGN).alias("campaign_name"),
        F.lit(None).cast("double").alias("ad_set_budget"),
        F.lit(None).cast("string").alias("ad_set_budget_type"),
        "amount_spent_usd",
        F.lit(None).cast("string").alias("campaign_delivery"),
        "reach",
        "impressions",
        "frequency",
        "website_purchases",
        "website_purchases_conversion_value",
        "website_purchase_roas",
        "link_clicks",
        "cost_per_purchase_usd",
        F.lit(None).cast("double").alias("cpm_usd"),
        F.lit("account").alias("source_granularity"),
    )
    return camp.unionByName(acct)


def social_daily_facts(unified: DataFrame) -> DataFrame:
    """Unified daily social rows with a key; ``source_granularity`` follows the campaign."""
    rest = [c for c in SOCIAL_DAILY_COLUMNS if c not in ("report_date_start", "report_date_end", "campaign_name")]
    return unified.select(
        surrogate_key("report_date_start", "campaign_name", "source_granularity")
        .alias("facebook_ads_daily_key"),
        "report_date_start",
        "report_date_end",
        "campaign_name",
        "source_granularity",
        *rest,
    )


#: Platform labels of the monthly ad table, one per ad feed.
AD_PLATFORMS = ("facebook", "google_ads_search", "google_ads_shopping")


def monthly_ad_performance(adsets: DataFrame, search: DataFrame, shopping: DataFrame) -> DataFrame:
    """Cost, impressions, conversions and conversion value per platform and month."""
    social = adsets.select(
        F.lit("facebook").alias("platform"),
        month_start("report_date").alias("report_month"),
        F.col("amount_spent_usd").alias("cost"),
        "impressions",
        F.col("website_purchases").cast("double").alias("conversions"),
        F.col("website_purchases_conversion_value").alias("conversion_value"),
    )

    def paid(df: DataFrame, platform: str) -> DataFrame:
        return df.select(
            F.lit(platform).alias("platform"),
            "report_month",
            "cost",
            "impressions",
            F.col("conversions").cast("double").alias("conversions"),
            "conversion_value",
        )

    rows = social.unionByName(paid(search, "google_ads_search")).unionByName(
        paid(shopping, "google_ads_shopping")
    )
    return rows.groupBy("platform", "report_month").agg(
        exact_sum("cost").alias("cost"),
        F.sum("impressions").alias("impressions"),
        exact_sum("conversions").alias("conversions"),
        exact_sum("conversion_value").alias("conversion_value"),
    )


#: Spend platforms broken out in the daily table, with their output columns.
SPEND_PLATFORMS = (
    ("facebook", "facebook_spend"),
    ("google_ads", "google_spend"),
    ("bing", "bing_spend"),
    ("pinterest", "pinterest_spend"),
)


def daily_ad_performance(
    spend: DataFrame, daily: DataFrame, platforms=SPEND_PLATFORMS
) -> DataFrame:
    """Spend per day and platform beside the store's daily revenue, with blended ROAS.

    Platforms match exactly; unlisted ones count only in the total. The spend
    side is one row per day, and the revenue side too, so the join is between
    two small aggregates; adaptive execution broadcasts whichever is small.
    """
    per_platform = [
        exact_sum(F.when(F.col("platform") == p, F.col("spend")).otherwise(F.lit(0.0))).alias(name)
        for p, name in platforms
    ]
    days = spend.groupBy("spend_date").agg(exact_sum("spend").alias("total_ad_spend"), *per_platform)
    store = daily.select(
        F.col("order_date").alias("_day"),
        "order_count",
        F.col("revenue").alias("shopify_revenue"),
        "quantity",
        "avg_order_value",
    )
    joined = days.join(store, days["spend_date"] == store["_day"], "left")
    return joined.select(
        surrogate_key("spend_date").alias("daily_ad_performance_key"),
        "spend_date",
        "total_ad_spend",
        *[name for _, name in platforms],
        "order_count",
        "shopify_revenue",
        "quantity",
        "avg_order_value",
        ratio("shopify_revenue", "total_ad_spend").alias("blended_roas"),
    )


def audience_performance(adsets: DataFrame) -> DataFrame:
    """Social results per audience type and report date (two dates of a month stay apart)."""
    agg = adsets.groupBy("audience_type", "report_date").agg(
        F.sum("impressions").alias("impressions"),
        exact_sum("amount_spent_usd").alias("amount_spent_usd"),
        F.sum("website_purchases").alias("website_purchases"),
        exact_sum("website_purchases_conversion_value").alias("website_purchases_conversion_value"),
    )
    return agg.select(
        surrogate_key("audience_type", "report_date").alias("fb_monthly_audience_key"),
        "audience_type",
        month_start("report_date").alias("report_month"),
        "impressions",
        "amount_spent_usd",
        "website_purchases",
        "website_purchases_conversion_value",
        ratio("website_purchases_conversion_value", "amount_spent_usd").alias("platform_roas"),
        ratio("amount_spent_usd", "website_purchases").alias("cost_per_purchase"),
    )


def _paid_measures() -> list:
    return [
        exact_sum("cost").alias("cost"),
        F.sum("impressions").alias("impressions"),
        exact_sum("conversions").alias("conversions"),
        exact_sum("conversion_value").alias("conversion_value"),
    ]


def _paid_ratios() -> list:
    return [
        "cost",
        "impressions",
        (F.try_divide(F.col("cost"), F.col("impressions")) * F.lit(1000.0)).alias("cpm"),
        "conversions",
        "conversion_value",
        ratio("conversion_value", "cost").alias("conversion_value_per_cost"),
        ratio("cost", "conversions").alias("cost_per_conversion"),
    ]


def search_performance(search: DataFrame) -> DataFrame:
    """Paid search per month and keyword category: sums, CPM and efficiency ratios."""
    agg = search.groupBy("report_month", "keyword_category").agg(*_paid_measures())
    return agg.select(
        surrogate_key("report_month", "keyword_category").alias("google_search_monthly_key"),
        "report_month",
        "keyword_category",
        *_paid_ratios(),
    )


def shopping_performance(shopping: DataFrame) -> DataFrame:
    """Shopping ads per month and item, with the item's smallest product type."""
    agg = shopping.groupBy("report_month", "item_id").agg(
        F.min("product_type_level1").alias("product_type_level1"), *_paid_measures()
    )
    return agg.select(
        surrogate_key("report_month", "item_id").alias("google_shopping_monthly_key"),
        "report_month",
        "item_id",
        "product_type_level1",
        *_paid_ratios(),
    )


def web_traffic_facts(traffic: DataFrame) -> DataFrame:
    """Staged traffic rows with a (month, source/medium) key; nothing aggregated."""
    return traffic.select(
        surrogate_key("report_month", "source_medium").alias("ga_source_medium_key"), *traffic.columns
    )
