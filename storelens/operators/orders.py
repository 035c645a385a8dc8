"""Order models: baskets, daily and monthly revenue, order and line facts.

Inputs are staged frames (see :mod:`storelens.operators.staging`). Revenue is
summed as given: no status filter, refund netting or currency conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import exact_sum, ratio, surrogate_key, utc_date, utc_month
from storelens.functions.joins import left_join_unique

BASKET_MEASURES = (
    "line_item_count_actual",
    "distinct_product_family_count",
    "product_families",
    "items_total_quantity",
    "total_line_item_revenue",
)


def basket_by_order(items: DataFrame) -> DataFrame:
    """Per non-NULL order id: line count, distinct families, family list, quantity, revenue.

    The set of families of one order is bounded by the number of product
    families, so one ``collect_set`` serves the distinct count and the sorted
    list. Aggregation is partial on the map side, so a popular product or a
    large order does not overload one reducer.
    """
    families = F.collect_set("product_family")
    agg = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_item_count_actual"),
            families.alias("_families"),
            F.sum("quantity").alias("items_total_quantity"),
            exact_sum("revenue").alias("total_line_item_revenue"),
        )
    )
    return agg.select(
        "order_id",
        "line_item_count_actual",
        F.size("_families").cast("bigint").alias("distinct_product_family_count"),
        F.when(F.size("_families") > 0, F.array_join(F.array_sort("_families"), ", "))
        .alias("product_families"),
        "items_total_quantity",
        "total_line_item_revenue",
    )


def orders_with_basket(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every staged order row with its five basket measures (NULL without lines)."""
    joined = left_join_unique(orders, basket_by_order(items), "order_id")
    return joined.select(*orders.columns, *BASKET_MEASURES)


def _revenue_measures() -> list:
    return [
        F.countDistinct("order_id").alias("order_count"),
        exact_sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
    ]


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue, quantity and average order value per UTC calendar day."""
    agg = orders.groupBy(utc_date("order_timestamp").alias("order_date")).agg(*_revenue_measures())
    return agg.withColumn("avg_order_value", ratio("revenue", "order_count"))


def store_months(orders: DataFrame) -> DataFrame:
    """Monthly revenue measures plus ``has_known_customer`` (any order with a customer id).

    One aggregate serves both the revenue columns and the flag that the
    new-customer count needs, so the orders are scanned and shuffled once.
    """
    agg = orders.groupBy(utc_month("order_timestamp").alias("order_month")).agg(
        *_revenue_measures(), F.max(F.col("customer_id").isNotNull()).alias("has_known_customer")
    )
    return agg.withColumn("avg_order_value", ratio("revenue", "order_count"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """The daily measures per calendar month, counted from orders (not summed from days)."""
    agg = orders.groupBy(utc_month("order_timestamp").alias("order_month")).agg(*_revenue_measures())
    return agg.withColumn("avg_order_value", ratio("revenue", "order_count"))


ORDER_FACT_ATTRIBUTES = (
    "order_id", "order_timestamp", "customer_id", "customer_email_hash", "revenue", "quantity",
    "cost", "shipping", "tax", "discount", "amount_refunded", "order_status", "day_of_week",
    "device", "channel", "source", "state", "country_code", "order_source", "is_gift_card",
    "gift_card_revenue", "fulfillment_status", "cancelled_at", "closed_at", "cancel_reason",
)


def order_facts(basket_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order fact table from :func:`orders_with_basket` and the customer lifetime table.

    Customer figures come from the lifetime row with an equal non-NULL
    customer id; guests get NULL. ``is_first_order`` is true for every order
    tied at the customer's first timestamp.
    """
    lifetime = customers.select(
        "customer_id",
        "first_order_date",
        F.col("total_orders").alias("customer_total_orders"),
        F.col("total_revenue").alias("customer_total_revenue"),
        "is_repeat_customer",
        "customer_lifetime_days",
    )
    joined = left_join_unique(basket_orders, lifetime, "customer_id")
    return joined.select(
        surrogate_key("order_id").alias("order_key"),
        *ORDER_FACT_ATTRIBUTES,
        *BASKET_MEASURES,
        "first_order_date",
        "customer_total_orders",
        "customer_total_revenue",
        "is_repeat_customer",
        "customer_lifetime_days",
        (F.col("order_timestamp") == F.col("first_order_date")).alias("is_first_order"),
    )


ITEM_FACT_COLUMNS = (
    "order_id", "order_timestamp", "transaction_id", "order_source", "order_status",
    "fulfillment_status", "customer_email_hash", "base_product_id", "variant_id", "sku",
    "product_name", "quantity", "revenue", "pre_tax_price", "tax", "shipping", "discount",
    "amount_refunded", "quantity_refunded", "product_family", "product_form", "pack_size_months",
    "is_bundle", "product_mapping_status",
)


def order_item_facts(items: DataFrame) -> DataFrame:
    """Staged lines with a line key, without the normalized and mapping-detail columns.

    The key repeats where an order lists a variant twice or a row repeats; it
    is never used to deduplicate.
    """
    return items.select(
        surrogate_key("order_id", "base_product_id", "variant_id").alias("order_item_key"),
        *ITEM_FACT_COLUMNS,
    )


def revenue_reconciliation(
    orders: DataFrame,
    daily: DataFrame,
    monthly: DataFrame,
    customers: DataFrame,
    facts: DataFrame,
    rel_tol: float = 1e-6,
) -> DataFrame:
    """One row comparing revenue totals of orders, days, months and customers.

    Each total is a scalar subquery over its model; the two over the order
    rows are merged by Catalyst into one scan. No join is needed to put the
    totals side by side.
    """

    def total(df: DataFrame, expr: Column) -> Column:
        return df.agg(expr.alias("v")).scalar()

    rows = F.count(F.lit(1))
    row = orders.sparkSession.range(1).select(
        total(orders, rows).alias("order_rows"),
        total(orders, exact_sum("revenue")).alias("orders_revenue"),
        total(daily, exact_sum("revenue")).alias("daily_revenue_total"),
        total(monthly, exact_sum("revenue")).alias("monthly_revenue_total"),
        total(customers, exact_sum("total_revenue")).alias("customer_revenue_total"),
        total(facts, rows).alias("fact_rows"),
    )
    base = F.col("orders_revenue")
    tol = F.greatest(F.abs(base) * F.lit(rel_tol), F.lit(rel_tol))

    def close(c: str):
        both_null = base.isNull() & F.col(c).isNull()
        return both_null | F.coalesce(F.abs(F.col(c) - base) <= tol, F.lit(False))

    agree = (
        close("daily_revenue_total")
        & close("monthly_revenue_total")
        & close("customer_revenue_total")
        & (F.col("fact_rows") == F.col("order_rows"))
    )
    return row.withColumn("agree", agree)


def product_family_sales(items: DataFrame) -> DataFrame:
    """Monthly lines, units, orders and revenue per product family, from the order lines.

    Lines of every order are counted, orphans included; a NULL family or month
    forms its own group. Aggregation is partial on the map side, so a hero
    product holding a large share of lines does not overload one reducer.
    """
    agg = items.groupBy(utc_month("order_timestamp").alias("report_month"), "product_family").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        exact_sum("revenue").alias("revenue"),
    )
    return agg.select(
        "report_month",
        "product_family",
        "line_count",
        "order_count",
        "units",
        "revenue",
        ratio("revenue", "order_count").alias("revenue_per_order"),
        ratio("revenue", "units").alias("revenue_per_unit"),
    )
