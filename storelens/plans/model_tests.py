"""The declared data tests of every model, and jobs that run them.

``DECLARED_TESTS`` lists the 94 tests: 64 not-null, 24 unique, 4 accepted-value
and 2 relationship tests over staging views, intermediate models and marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import model_tests as mt
from storelens.operators.customers import SEGMENTS
from storelens.operators.marketing import AD_PLATFORMS
from storelens.plans.models import Models

NOT_NULL: dict[str, tuple[str, ...]] = {
    "stage_orders": ("order_id", "order_timestamp"),
    "stage_order_items": ("order_id", "order_timestamp"),
    "stage_social_campaigns": ("report_date_start", "campaign_name"),
    "stage_social_account": ("report_date_start",),
    "stage_social_adsets": ("ad_set_id", "report_date"),
    "stage_search_ads": ("report_month", "keyword_category"),
    "stage_shopping_ads": ("report_month", "item_id"),
    "stage_web_traffic": ("source_medium", "report_month"),
    "stage_ad_spend": ("platform", "spend_date"),
    "stage_retail_sales": ("week_ending_date", "upc"),
}

MODEL_NOT_NULL: dict[str, tuple[str, ...]] = {
    "unify_social_daily": ("report_date_start",),
    "orders_with_basket": ("order_id", "customer_id"),
    "customer_lifetime": ("customer_id", "total_orders", "is_repeat_customer"),
    "daily_revenue": ("order_date",),
    "monthly_revenue": ("order_month",),
    "monthly_ad_performance": ("platform", "report_month"),
    "date_dimension": ("date_day",),
    "customer_dimension": ("customer_id", "cohort_month"),
    "product_dimension": ("anonymized_product_code", "product_family"),
    "order_facts": ("order_key", "order_id", "customer_id", "order_status"),
    "order_item_facts": ("order_item_key", "order_id"),
    "cohort_retention": ("cohort_retention_key", "cohort_month"),
    "monthly_growth": ("monthly_growth_key", "report_month"),
    "rfm_segments": ("customer_segment_key", "customer_id", "customer_segment"),
    "daily_ad_performance": ("daily_ad_performance_key", "spend_date"),
    "social_daily_facts": ("facebook_ads_daily_key", "report_date_start"),
    "audience_performance": ("fb_monthly_audience_key", "audience_type"),
    "search_performance": ("google_search_monthly_key", "report_month"),
    "shopping_performance": ("google_shopping_monthly_key", "report_month"),
    "web_traffic_facts": ("ga_source_medium_key", "source_medium"),
    "channel_overview": ("monthly_channel_overview_key", "report_month"),
    "retail_weekly_facts": ("retail_weekly_sales_key", "week_ending_date", "upc"),
}

UNIQUE: tuple[tuple[str, str], ...] = (
    ("stage_orders", "order_id"),
    ("orders_with_basket", "order_id"),
    ("customer_lifetime", "customer_id"),
    ("daily_revenue", "order_date"),
    ("monthly_revenue", "order_month"),
    ("daily_ad_performance", "spend_date"),
    ("search_performance", "google_search_monthly_key"),
    ("shopping_performance", "google_shopping_monthly_key"),
    ("audience_performance", "fb_monthly_audience_key"),
    ("web_traffic_facts", "ga_source_medium_key"),
    ("retail_weekly_facts", "retail_weekly_sales_key"),
)

MODEL_UNIQUE: tuple[tuple[str, str], ...] = (
    ("date_dimension", "date_day"),
    ("customer_dimension", "customer_id"),
    ("product_dimension", "anonymized_product_code"),
    ("order_facts", "order_key"),
    ("order_facts", "order_id"),
    ("cohort_retention", "cohort_retention_key"),
    ("monthly_growth", "monthly_growth_key"),
    ("rfm_segments", "customer_segment_key"),
    ("rfm_segments", "customer_id"),
    ("daily_ad_performance", "daily_ad_performance_key"),
    ("social_daily_facts", "facebook_ads_daily_key"),
    ("channel_overview", "monthly_channel_overview_key"),
    ("channel_overview", "report_month"),
)

RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("order_facts", "customer_id", "customer_dimension", "customer_id"),
    ("rfm_segments", "customer_id", "customer_dimension", "customer_id"),
)

#: Counts of the declared tests, by kind.
DECLARED_TESTS = {
    "not_null": sum(map(len, NOT_NULL.values())) + sum(map(len, MODEL_NOT_NULL.values())),
    "unique": len(UNIQUE) + len(MODEL_UNIQUE),
    "accepted_values": 4,
    "relationships": len(RELATIONSHIPS),
}


def _accepted(models: Models) -> DataFrame:
    lookup_families = models.product_lookup().select("product_family")
    return mt.union_all([
        mt.expect_accepted_values(models.model("unify_social_daily"), "unify_social_daily",
                                  "source_granularity", ["campaign", "account"]),
        mt.expect_accepted_values(models.model("monthly_ad_performance"), "monthly_ad_performance",
                                  "platform", list(AD_PLATFORMS)),
        mt.expect_accepted_values(models.model("order_item_facts"), "order_item_facts", "product_family",
                                  lookup_families, where=F.col("product_mapping_status") == "mapped"),
        mt.expect_accepted_values(models.model("rfm_segments"), "rfm_segments", "customer_segment",
                                  list(SEGMENTS)),
    ])


def _relationships(models: Models) -> DataFrame:
    return mt.union_all([
        mt.expect_relationship(models.model(c), c, cc, models.model(p), pc) for c, cc, p, pc in RELATIONSHIPS
    ])


def expect_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null tests of the staged tables' key columns."""
    models = Models(spark, source_dir)
    return mt.not_null_suite({t: models.model(t) for t in NOT_NULL}, NOT_NULL)


def expect_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness tests of key columns of staged tables and models."""
    models = Models(spark, source_dir)
    return mt.union_all([mt.expect_unique(models.model(t), t, c) for t, c in UNIQUE])


def expect_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted-value tests of grain, platform, product family and segment columns."""
    return _accepted(Models(spark, source_dir))


def expect_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship tests of order facts and segments to the customer dimension."""
    return _relationships(Models(spark, source_dir))


def all_declared_tests(models: Models) -> DataFrame:
    """All 94 declared tests over the given (possibly already published) models."""
    pairs = {**NOT_NULL, **MODEL_NOT_NULL}
    return mt.union_all([
        mt.not_null_suite({t: models.model(t) for t in pairs}, pairs),
        *[mt.expect_unique(models.model(t), t, c) for t, c in (*UNIQUE, *MODEL_UNIQUE)],
        _accepted(models),
        _relationships(models),
    ])


def run_model_tests(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build every model (marts stored as tables), then run all declared tests on them."""
    from storelens.plans.pipelines import build_models

    models = build_models(spark, source_dir, target)
    return all_declared_tests(models)
