"""Declared schemas of the raw exports and the product lookup.

Every column is nullable; keys are expected but never enforced. The names are
the export names, misspellings included (``processiong_method``).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ORDERS = """
order_id STRING, timestamp TIMESTAMP, customer_email STRING, revenue DOUBLE, quantity BIGINT,
cost DOUBLE, shipping DOUBLE, tax DOUBLE, discount DOUBLE, status STRING, day_of_week STRING,
device STRING, channel STRING, source STRING, metro STRING, campaign STRING, amount_refunded DOUBLE,
current_device STRING, current_channel STRING, current_source STRING, current_metro STRING,
current_campaign STRING, transaction_id STRING, gift_card_revenue DOUBLE, is_gift_card BOOLEAN,
order_source STRING, state STRING, country_code STRING, line_item_count BIGINT,
highest_priced_product DOUBLE, lowest_priced_product DOUBLE, currency STRING, fulfillment_status STRING,
user_id STRING, user STRING, location_id STRING, pos_id STRING, processiong_method STRING,
source_identifier STRING, gateway STRING, location STRING, pos STRING, app_id STRING,
cancelled_at TIMESTAMP, closed_at TIMESTAMP, cancel_reason STRING, sales_channel_id STRING,
sales_channel STRING, customer_id STRING
"""

_ORDER_LINES = """
timestamp TIMESTAMP, order_id STRING, transaction_id STRING, order_source STRING, status STRING,
fulfillment_status STRING, customer_email STRING, base_product_id STRING, variant_id STRING, sku STRING,
product STRING, quantity BIGINT, revenue DOUBLE, pre_tax_price DOUBLE, tax DOUBLE, shipping DOUBLE,
discount DOUBLE, amount_refunded DOUBLE, quantity_refunded BIGINT, normalized_base_product_id STRING,
normalized_variant_id STRING, normalized_sku STRING, normalized_product_name STRING,
product_family STRING, product_form STRING, pack_size_months BIGINT, is_bundle BOOLEAN,
product_mapping_status STRING, mapping_key_used STRING, mapping_notes STRING
"""

_SOCIAL_CAMPAIGNS = """
reporting_starts DATE, reporting_ends DATE, campaign_name STRING, ad_set_budget DOUBLE,
ad_set_budget_type STRING, amount_spent_usd DOUBLE, campaign_delivery STRING, reach BIGINT,
impressions BIGINT, frequency DOUBLE, website_purchases BIGINT,
website_purchases_conversion_value DOUBLE, website_purchase_roas DOUBLE, link_clicks BIGINT,
cost_per_purchase_usd DOUBLE, cpm_usd DOUBLE
"""

_SOCIAL_ACCOUNT = """
reporting_starts DATE, reporting_ends DATE, account_name STRING, reach BIGINT, impressions BIGINT,
frequency DOUBLE, amount_spent_usd DOUBLE, link_clicks BIGINT, website_purchases BIGINT,
website_purchases_conversion_value DOUBLE, cost_per_purchase_usd DOUBLE, website_purchase_roas DOUBLE
"""

_SOCIAL_ADSETS = """
month_start_end STRING, month STRING, date DATE, ad_set_id STRING, campaign_id STRING,
impressions BIGINT, amount_spent_usd DOUBLE, starts STRING, ends STRING, cpm DOUBLE,
website_purchases BIGINT, website_purchases_conversion_value DOUBLE, reporting_starts DATE,
reporting_ends DATE, audience_type STRING
"""

_SEARCH = """
month DATE, account STRING, campaign_type STRING, keyword_category STRING, currency STRING, cost DOUBLE,
impressions BIGINT, ctr DOUBLE, avg_cpc DOUBLE, conversions DOUBLE, conv_rate DOUBLE, conv_value DOUBLE,
conv_value_per_cost DOUBLE, cost_per_conv DOUBLE
"""

_SHOPPING = """
month DATE, account STRING, campaign_type STRING, item_id STRING, product_type_level1 STRING,
currency STRING, cost DOUBLE, impressions BIGINT, ctr DOUBLE, avg_cpc DOUBLE, conversions DOUBLE,
conv_rate DOUBLE, conv_value DOUBLE, conv_value_per_cost DOUBLE, cost_per_conv DOUBLE
"""

_AD_SPEND = "platform STRING, date DATE, spend DOUBLE"

_WEB_TRAFFIC = """
source_medium STRING, month_of_year DATE, users BIGINT, sessions BIGINT, revenue DOUBLE,
transactions BIGINT, avg_order_value DOUBLE, ecommerce_conversion_rate DOUBLE, per_session_value DOUBLE
"""

_RETAIL = """
week_ending_date DATE, fiscal_week STRING, file_date DATE, upc STRING, retailer_item_number STRING,
item_description STRING, retail_price DOUBLE, total_sales_ty_units DOUBLE, total_sales_ly_units DOUBLE,
total_sales_units_chg_pct DOUBLE, total_sales_ty_dollars DOUBLE, total_sales_ly_dollars DOUBLE,
total_sales_dollars_chg_pct DOUBLE, comp_sales_ty_units DOUBLE, comp_sales_ly_units DOUBLE,
comp_sales_units_chg_pct DOUBLE, comp_sales_ty_dollars DOUBLE, comp_sales_ly_dollars DOUBLE,
comp_sales_dollars_chg_pct DOUBLE, noncomp_sales_ty_units DOUBLE, noncomp_sales_ly_units DOUBLE,
noncomp_sales_units_chg_pct DOUBLE, noncomp_sales_ty_dollars DOUBLE, noncomp_sales_ly_dollars DOUBLE,
noncomp_sales_dollars_chg_pct DOUBLE, dotcom_sales_ty_units DOUBLE, dotcom_sales_ly_units DOUBLE,
dotcom_sales_units_chg_pct DOUBLE, dotcom_sales_ty_dollars DOUBLE, dotcom_sales_ly_dollars DOUBLE,
dotcom_sales_dollars_chg_pct DOUBLE, total_eoh_ty_units DOUBLE, total_eoh_ly_units DOUBLE,
dc_eoh_ty_units DOUBLE, dc_eoh_ly_units DOUBLE, store_eoh_ty_units DOUBLE, store_eoh_ly_units DOUBLE,
store_in_stock_pct DOUBLE
"""

_PRODUCT_MAP = """
mapping_key_type STRING, mapping_key_value STRING, anonymized_product_code STRING,
anonymized_base_product_id STRING, anonymized_variant_id STRING, anonymized_sku STRING,
anonymized_product_name STRING, product_family STRING, product_form STRING,
pack_size_months BIGINT, is_bundle BOOLEAN, active BOOLEAN
"""

#: Raw exports by table name, as DDL in export column order.
RAW_DDL: dict[str, str] = {
    "shop_orders": _ORDERS,
    "shop_orders_core": _ORDERS,
    "shop_order_lines": _ORDER_LINES,
    "social_campaign_daily": _SOCIAL_CAMPAIGNS,
    "social_account_daily": _SOCIAL_ACCOUNT,
    "social_adset_monthly": _SOCIAL_ADSETS,
    "search_keyword_monthly": _SEARCH,
    "shopping_product_monthly": _SHOPPING,
    "ad_spend_daily": _AD_SPEND,
    "web_traffic_monthly": _WEB_TRAFFIC,
    "retail_weekly": _RETAIL,
}

#: The product lookup: pack size is an integer, the two flags booleans, the rest text.
PRODUCT_MAP_DDL = _PRODUCT_MAP

#: Tables whose rows carry an order timestamp and are stored by month.
MONTH_PARTITIONED = ("shop_orders", "shop_orders_core", "shop_order_lines")

#: The eleven exports a full load reads, in load order.
RAW_TABLES: tuple[str, ...] = tuple(RAW_DDL)


_TYPES = {
    "STRING": StringType(),
    "TIMESTAMP": TimestampType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
}


@lru_cache(maxsize=None)
def schema_of(table: str) -> StructType:
    """Declared schema of a raw export or of ``product_map`` (every column nullable)."""
    ddl = PRODUCT_MAP_DDL if table == "product_map" else RAW_DDL[table]
    fields = []
    for part in " ".join(ddl.split()).split(", "):
        name, type_name = part.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)
