"""Model queries over a folder of raw tables.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame;
``source_dir`` holds the raw tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import monitoring
from storelens.plans.models import Models
from storelens.sources.raw import RawTables


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of the core-commerce orders."""
    return Models(spark, source_dir).stage_orders()


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of order lines with product attributes."""
    return Models(spark, source_dir).stage_order_items()


def stage_social_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of daily social-ad rows per campaign."""
    return Models(spark, source_dir).stage_social_campaigns()


def stage_social_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of daily social-ad account totals."""
    return Models(spark, source_dir).stage_social_account()


def stage_social_adsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of monthly social-ad rows per ad set."""
    return Models(spark, source_dir).stage_social_adsets()


def stage_search_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of monthly paid-search rows."""
    return Models(spark, source_dir).stage_search_ads()


def stage_shopping_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of monthly shopping-ad rows."""
    return Models(spark, source_dir).stage_shopping_ads()


def stage_web_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of monthly site traffic."""
    return Models(spark, source_dir).stage_web_traffic()


def stage_ad_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, renamed view of daily ad spend per platform."""
    return Models(spark, source_dir).stage_ad_spend()


def stage_retail_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed view of weekly retail-partner sales."""
    return Models(spark, source_dir).stage_retail_sales()


def customer_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last order, totals, average order value, state, country."""
    return Models(spark, source_dir).customer_lifetime()


def orders_with_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every core order with its basket measures from the order lines."""
    return Models(spark, source_dir).orders_with_basket()


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store orders, revenue, quantity and average order value per UTC day."""
    return Models(spark, source_dir).daily_revenue()


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store orders, revenue, quantity and average order value per month."""
    return Models(spark, source_dir).monthly_revenue()


def unify_social_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily social-ad campaign and account rows stacked and tagged with their grain."""
    return Models(spark, source_dir).unify_social_daily()


def monthly_ad_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cost, impressions, conversions and value per ad platform."""
    return Models(spark, source_dir).monthly_ad_performance()


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifetime measures plus the cohort month."""
    return Models(spark, source_dir).customer_dimension()


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product code with per-attribute minima over the lookup."""
    return Models(spark, source_dir).product_dimension()


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of whole years spanning the order period."""
    return Models(spark, source_dir).date_dimension()


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact table with basket, customer figures and first-order flag."""
    return Models(spark, source_dir).order_facts()


def order_item_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line fact table with a line key."""
    return Models(spark, source_dir).order_item_facts()


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort sizes, active customers and retention rates."""
    return Models(spark, source_dir).cohort_retention()


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores and segment per customer."""
    return Models(spark, source_dir).rfm_segments()


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose first order falls in each month with orders."""
    return Models(spark, source_dir).new_customers_by_month()


def channel_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly overview across store, ads, traffic and retail."""
    return Models(spark, source_dir).channel_overview()


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of six overview measures."""
    return Models(spark, source_dir).monthly_growth()


def daily_ad_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ad spend by platform beside store revenue, with blended ROAS."""
    return Models(spark, source_dir).daily_ad_performance()


def social_daily_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily social-ad fact table keyed by day, campaign and grain."""
    return Models(spark, source_dir).social_daily_facts()


def audience_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly social-ad results per audience type."""
    return Models(spark, source_dir).audience_performance()


def search_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly paid-search results per keyword category."""
    return Models(spark, source_dir).search_performance()


def shopping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shopping-ad results per item."""
    return Models(spark, source_dir).shopping_performance()


def web_traffic_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly site-traffic fact table with a row key."""
    return Models(spark, source_dir).web_traffic_facts()


def retail_weekly_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retail-partner sales fact table with a row key."""
    return Models(spark, source_dir).retail_weekly_facts()


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue totals of orders, days, months and customers side by side."""
    return Models(spark, source_dir).revenue_reconciliation()


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return Models(spark, source_dir).approx_monthly_customers()


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders, revenue and shares per RFM segment."""
    return Models(spark, source_dir).segment_summary()


def product_family_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lines, units, orders and revenue per product family."""
    return Models(spark, source_dir).product_family_sales()


def cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and cumulative revenue per customer by cohort month and month offset."""
    return Models(spark, source_dir).cohort_revenue()


def channel_mix_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly revenue, spend, new customers, ROAS, CAC and retail share."""
    return Models(spark, source_dir).channel_mix_by_quarter()


def acquisition_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, repeat share, orders and revenue by the channel of the first order."""
    return Models(spark, source_dir).acquisition_channels()


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each two products are bought together, and how far that exceeds chance."""
    return Models(spark, source_dir).product_affinity()


def monitor_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per day of every daily feed, with days flagged that differ from the two weeks before."""
    raw = RawTables(spark, source_dir)
    return monitoring.monitor_daily_volume({name: raw.get(name) for name in monitoring.DAILY_FEEDS})
