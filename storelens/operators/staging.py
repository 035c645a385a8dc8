"""Staging views: every raw column cast to its declared type, some renamed.

Staging never filters, deduplicates, trims or changes case; repeated rows and
NULLs pass through. All ten views are driven by one rename table per source
and the declared raw schema, so the column order is the export order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType, TimestampType

from storelens.sources.schemas import schema_of

#: Renames applied by each staging view: raw table, then raw name -> staged name.
STAGING: dict[str, tuple[str, dict[str, str]]] = {
    "stage_orders": ("shop_orders_core", {
        "timestamp": "order_timestamp",
        "customer_email": "customer_email_hash",
        "status": "order_status",
        "processiong_method": "processing_method",
    }),
    "stage_order_items": ("shop_order_lines", {
        "timestamp": "order_timestamp",
        "customer_email": "customer_email_hash",
        "status": "order_status",
        "product": "product_name",
    }),
    "stage_social_campaigns": ("social_campaign_daily", {
        "reporting_starts": "report_date_start",
        "reporting_ends": "report_date_end",
    }),
    "stage_social_account": ("social_account_daily", {
        "reporting_starts": "report_date_start",
        "reporting_ends": "report_date_end",
    }),
    "stage_social_adsets": ("social_adset_monthly", {
        "month": "month_label",
        "date": "report_date",
        "starts": "ad_set_start_date",
        "ends": "ad_set_end_date",
    }),
    "stage_search_ads": ("search_keyword_monthly", {
        "month": "report_month",
        "conv_rate": "conversion_rate",
        "conv_value": "conversion_value",
        "conv_value_per_cost": "conversion_value_per_cost",
        "cost_per_conv": "cost_per_conversion",
    }),
    "stage_shopping_ads": ("shopping_product_monthly", {
        "month": "report_month",
        "conv_rate": "conversion_rate",
        "conv_value": "conversion_value",
        "conv_value_per_cost": "conversion_value_per_cost",
        "cost_per_conv": "cost_per_conversion",
    }),
    "stage_web_traffic": ("web_traffic_monthly", {"month_of_year": "report_month"}),
    "stage_ad_spend": ("ad_spend_daily", {"date": "spend_date"}),
    "stage_retail_sales": ("retail_weekly", {}),
}


def stage(raw: DataFrame, view: str) -> DataFrame:
    """Apply one staging view to its raw table.

    The projection is one ``selectExpr`` call; a column whose raw type is
    already the declared type is only renamed. Exports carry UTC times, so a
    timestamp delivered without a zone (``timestamp_ntz``) is read as UTC,
    whatever the session time zone is.
    """
    table, renames = STAGING[view]
    actual = {f.name: f.dataType for f in raw.schema.fields}
    exprs = []
    for f in schema_of(table).fields:
        source = f"`{f.name}`"
        if isinstance(actual.get(f.name), TimestampNTZType) and isinstance(f.dataType, TimestampType):
            source = f"CAST(convert_timezone('UTC', current_timezone(), {source}) AS TIMESTAMP)"
        elif actual.get(f.name) != f.dataType:
            source = f"CAST({source} AS {f.dataType.simpleString()})"
        exprs.append(f"{source} AS `{renames.get(f.name, f.name)}`")
    return raw.selectExpr(*exprs)


def stage_orders(raw: DataFrame) -> DataFrame:
    """Core-commerce orders, the input of every order model."""
    return stage(raw, "stage_orders")


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with their product attributes."""
    return stage(raw, "stage_order_items")


def stage_social_campaigns(raw: DataFrame) -> DataFrame:
    """Daily social-ad rows per campaign."""
    return stage(raw, "stage_social_campaigns")


def stage_social_account(raw: DataFrame) -> DataFrame:
    """Daily social-ad account totals."""
    return stage(raw, "stage_social_account")


def stage_social_adsets(raw: DataFrame) -> DataFrame:
    """Monthly social-ad rows per ad set; the ad set's own dates stay text."""
    return stage(raw, "stage_social_adsets")


def stage_search_ads(raw: DataFrame) -> DataFrame:
    """Monthly paid-search rows per keyword category."""
    return stage(raw, "stage_search_ads")


def stage_shopping_ads(raw: DataFrame) -> DataFrame:
    """Monthly shopping-ad rows per item."""
    return stage(raw, "stage_shopping_ads")


def stage_web_traffic(raw: DataFrame) -> DataFrame:
    """Monthly site traffic per source and medium."""
    return stage(raw, "stage_web_traffic")


def stage_ad_spend(raw: DataFrame) -> DataFrame:
    """Daily ad spend per platform."""
    return stage(raw, "stage_ad_spend")


def stage_retail_sales(raw: DataFrame) -> DataFrame:
    """Weekly retail-partner sales per UPC, all 38 columns."""
    return stage(raw, "stage_retail_sales")
