"""Every model over the raw tables of one source, wired in dependency order.

:class:`Models` builds staging views, intermediate models and marts lazily
from one :class:`~storelens.sources.raw.RawTables`, sharing each scan and each
model between the marts that read it. Nothing runs until the caller writes or
collects a result, so Catalyst sees one plan per mart: filters and column
pruning reach the Parquet scans, and shared sub-plans reuse their exchanges.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import utc_date
from storelens.operators import baskets, channels, customers, dimensions, marketing, orders, staging
from storelens.sources.files import PRODUCT_LOOKUP_TYPES, empty_as_null
from storelens.sources.raw import RawTables


def _shared(method):
    """Build a model once per :class:`Models` instance and hand out the same DataFrame.

    Marts that read the same intermediate model then share one sub-plan, which
    saves analysis time and lets Spark reuse identical exchanges.
    """

    @functools.wraps(method)
    def wrapper(self, *args, **kwargs):
        key = (method.__name__, args, tuple(sorted(kwargs.items())))
        if key not in self._built:
            self._built[key] = method(self, *args, **kwargs)
        return self._built[key]

    return wrapper


class Models:
    """All models over one folder of raw tables, built lazily and shared between marts."""

    def __init__(self, spark: SparkSession, source_dir: str, raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw if raw is not None else RawTables(spark, source_dir)
        self._staged: dict[str, DataFrame] = {}
        self._built: dict[tuple, DataFrame] = {}

    def _stage(self, view: str) -> DataFrame:
        """A staged view, built once per instance and shared by the models that read it."""
        if view not in self._staged:
            table, _ = staging.STAGING[view]
            self._staged[view] = staging.stage(self.raw.get(table), view)
        return self._staged[view]

    def publish(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` from now on (a stored table), for every model built after.

        Marts that read other marts then read the stored table instead of
        recomputing it, which also cuts the lineage of the downstream plans.
        """
        self.__dict__[name] = lambda *args, **kwargs: df

    def model(self, name: str) -> DataFrame:
        """A model by name."""
        return getattr(self, name)()

    # staging
    def stage_orders(self) -> DataFrame:
        return self._stage("stage_orders")

    def stage_order_items(self) -> DataFrame:
        return self._stage("stage_order_items")

    def stage_social_campaigns(self) -> DataFrame:
        return self._stage("stage_social_campaigns")

    def stage_social_account(self) -> DataFrame:
        return self._stage("stage_social_account")

    def stage_social_adsets(self) -> DataFrame:
        return self._stage("stage_social_adsets")

    def stage_search_ads(self) -> DataFrame:
        return self._stage("stage_search_ads")

    def stage_shopping_ads(self) -> DataFrame:
        return self._stage("stage_shopping_ads")

    def stage_web_traffic(self) -> DataFrame:
        return self._stage("stage_web_traffic")

    def stage_ad_spend(self) -> DataFrame:
        return self._stage("stage_ad_spend")

    def stage_retail_sales(self) -> DataFrame:
        return self._stage("stage_retail_sales")

    def product_lookup(self) -> DataFrame:
        return empty_as_null(self.raw.product_map, PRODUCT_LOOKUP_TYPES)

    # intermediate
    @_shared
    def customer_lifetime(self) -> DataFrame:
        return customers.customer_lifetime(self.stage_orders())

    @_shared
    def orders_with_basket(self) -> DataFrame:
        return orders.orders_with_basket(self.stage_orders(), self.stage_order_items())

    @_shared
    def daily_revenue(self) -> DataFrame:
        return orders.daily_revenue(self.stage_orders())

    @_shared
    def monthly_revenue(self) -> DataFrame:
        return orders.monthly_revenue(self.stage_orders())

    @_shared
    def unify_social_daily(self) -> DataFrame:
        return marketing.unify_social_daily(self.stage_social_campaigns(), self.stage_social_account())

    @_shared
    def monthly_ad_performance(self) -> DataFrame:
        return marketing.monthly_ad_performance(
            self.stage_social_adsets(), self.stage_search_ads(), self.stage_shopping_ads()
        )

    # core marts
    @_shared
    def customer_dimension(self) -> DataFrame:
        return customers.customer_dimension(self.customer_lifetime())

    @_shared
    def date_dimension(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """Calendar of whole years around the order period (or of ``start`` to ``end``)."""
        stamps = self.stage_orders().select(utc_date("order_timestamp").alias("d"))
        bounds = stamps.agg(
            F.trunc(F.min("d"), "year").alias("start"),
            F.add_months(F.trunc(F.max("d"), "year"), 12).alias("end"),
        )
        if start is not None:
            bounds = bounds.withColumn("start", F.lit(start).cast("date"))
        if end is not None:
            bounds = bounds.withColumn("end", F.lit(end).cast("date"))
        return dimensions.calendar(dimensions.date_spine(bounds))

    @_shared
    def product_dimension(self) -> DataFrame:
        return dimensions.product_dimension(self.product_lookup())

    @_shared
    def order_facts(self) -> DataFrame:
        return orders.order_facts(self.orders_with_basket(), self.customer_lifetime())

    @_shared
    def order_item_facts(self) -> DataFrame:
        return orders.order_item_facts(self.stage_order_items())

    @_shared
    def cohort_retention(self) -> DataFrame:
        return customers.cohort_retention(self.stage_orders())

    @_shared
    def rfm_segments(self, as_of: str = "2020-12-31") -> DataFrame:
        return customers.rfm_segments(self.customer_dimension(), as_of)

    @_shared
    def new_customers_by_month(self) -> DataFrame:
        return customers.new_customers_by_month(self.stage_orders())

    @_shared
    def channel_overview(self) -> DataFrame:
        staged = self.stage_orders()
        return channels.channel_overview(
            orders.store_months(staged),
            self.monthly_ad_performance(),
            self.stage_web_traffic(),
            self.stage_retail_sales(),
            customers.first_orders_by_month(staged),
        )

    @_shared
    def monthly_growth(self) -> DataFrame:
        return channels.monthly_growth(self.channel_overview())

    # marketing and retail marts
    @_shared
    def daily_ad_performance(self) -> DataFrame:
        return marketing.daily_ad_performance(self.stage_ad_spend(), self.daily_revenue())

    @_shared
    def social_daily_facts(self) -> DataFrame:
        return marketing.social_daily_facts(self.unify_social_daily())

    @_shared
    def audience_performance(self) -> DataFrame:
        return marketing.audience_performance(self.stage_social_adsets())

    @_shared
    def search_performance(self) -> DataFrame:
        return marketing.search_performance(self.stage_search_ads())

    @_shared
    def shopping_performance(self) -> DataFrame:
        return marketing.shopping_performance(self.stage_shopping_ads())

    @_shared
    def web_traffic_facts(self) -> DataFrame:
        return marketing.web_traffic_facts(self.stage_web_traffic())

    @_shared
    def retail_weekly_facts(self) -> DataFrame:
        return channels.retail_weekly_facts(self.stage_retail_sales())

    # checks across models
    @_shared
    def revenue_reconciliation(self) -> DataFrame:
        return orders.revenue_reconciliation(
            self.stage_orders(),
            self.daily_revenue(),
            self.monthly_revenue(),
            self.customer_lifetime(),
            self.order_facts(),
        )

    @_shared
    def channel_mix_by_quarter(self) -> DataFrame:
        return channels.channel_mix_by_quarter(self.channel_overview())

    @_shared
    def cohort_revenue(self) -> DataFrame:
        return customers.cohort_revenue(self.stage_orders())

    @_shared
    def segment_summary(self) -> DataFrame:
        return customers.segment_summary(self.rfm_segments())

    @_shared
    def product_family_sales(self) -> DataFrame:
        return orders.product_family_sales(self.stage_order_items())

    @_shared
    def approx_monthly_customers(self) -> DataFrame:
        return customers.approx_monthly_customers(self.stage_orders())

    @_shared
    def acquisition_channels(self) -> DataFrame:
        return customers.acquisition_channels(self.stage_orders())

    @_shared
    def product_affinity(self) -> DataFrame:
        return baskets.product_affinity(self.stage_order_items())


#: Staging views, intermediate models and marts in dependency order, with how
#: each is published: staging and intermediate models as views, marts as tables.
MODEL_LAYERS: tuple[tuple[str, str], ...] = (
    *[(name, "view") for name in (
        "stage_orders", "stage_order_items", "stage_social_campaigns", "stage_social_account",
        "stage_social_adsets", "stage_search_ads", "stage_shopping_ads", "stage_web_traffic",
        "stage_ad_spend", "stage_retail_sales",
        "customer_lifetime", "orders_with_basket", "daily_revenue", "monthly_revenue",
        "unify_social_daily", "monthly_ad_performance",
    )],
    *[(name, "table") for name in (
        "customer_dimension", "product_dimension", "order_facts", "order_item_facts",
        "cohort_retention", "rfm_segments", "channel_overview", "monthly_growth",
        "daily_ad_performance", "social_daily_facts", "audience_performance",
        "search_performance", "shopping_performance", "web_traffic_facts",
        "retail_weekly_facts", "date_dimension",
    )],
)

