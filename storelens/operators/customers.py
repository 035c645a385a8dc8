"""Customer models: lifetime totals, dimension, cohorts, RFM segments, new customers.

A single customer (a shared account) may hold a large share of all orders, so
every per-customer step aggregates on the map side before its shuffle; no step
sends all orders of one customer to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import (
    count_if,
    exact_sum,
    pct,
    ratio,
    surrogate_key,
    utc_date,
    utc_month,
    whole_months_between,
)


def _customer_key() -> F.Column:
    """NULL-safe grouping key: the guest flag and the id, never NULL itself."""
    return F.struct(
        F.col("customer_id").isNull().alias("guest"),
        F.coalesce(F.col("customer_id"), F.lit("")).alias("id"),
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Per customer id (NULL forms one row): first/last order time, totals, state, country.

    Totals use hash aggregation, partial on the map side, so a shared account
    with a large share of all orders ships one row per map task. String
    minima (state, country) cannot be hash-aggregated, so they are taken in a
    second, narrow aggregate. Both group by the same NULL-safe key, so they
    come out partitioned alike and are joined without another shuffle.
    """
    keyed = orders.withColumn("_customer", _customer_key())
    totals = keyed.groupBy("_customer").agg(
        F.min("order_timestamp").alias("first_order_date"),
        F.max("order_timestamp").alias("last_order_date"),
        F.countDistinct("order_id").alias("total_orders"),
        exact_sum("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
    )
    places = keyed.groupBy("_customer").agg(
        F.min("state").alias("state"), F.min("country_code").alias("country_code")
    )
    agg = totals.join(places, "_customer", "left")
    customer_id = F.when(~F.col("_customer.guest"), F.col("_customer.id"))
    return agg.select(
        customer_id.alias("customer_id"),
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_revenue",
        "total_quantity",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        (F.col("total_orders") > 1).alias("is_repeat_customer"),
        F.datediff(utc_date("last_order_date"), utc_date("first_order_date"))
        .cast("bigint")
        .alias("customer_lifetime_days"),
        "state",
        "country_code",
    )


def customer_dimension(lifetime: DataFrame) -> DataFrame:
    """Lifetime rows plus the cohort month of the first order, placed before ``state``."""
    cols = [c for c in lifetime.columns if c not in ("state", "country_code")]
    return lifetime.select(
        *cols, utc_month("first_order_date").alias("cohort_month"), "state", "country_code"
    )


def customer_months(orders: DataFrame) -> DataFrame:
    """One row per known customer: the set of UTC months with orders, and the cohort month.

    ``collect_set`` is combined on the map side, so each map task ships one
    row per customer; a set holds at most one entry per calendar month.
    ``has_undated`` marks customers with an order lacking a timestamp.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.collect_set(utc_month("order_timestamp")).alias("months"),
            F.max(F.col("order_timestamp").isNull()).alias("has_undated"),
        )
        .withColumn("cohort_month", F.array_min("months"))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per (cohort month, months since first order): cohort size, active customers, rate.

    Customers without a dated order have no cohort and are left out. Orders
    without a timestamp form rows with a NULL offset.
    """
    per_customer = customer_months(orders).where(F.col("cohort_month").isNotNull())
    active_months = F.when(
        F.col("has_undated"), F.concat("months", F.array(F.lit(None).cast("date")))
    ).otherwise(F.col("months"))
    pairs = per_customer.select(
        "cohort_month", F.explode(active_months).alias("order_month")
    )
    retention = pairs.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every customer of a cohort is active in the cohort month itself, so the
    # offset-0 count is the cohort size; spread it over the cohort's rows.
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(
        F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))
    ).over(by_cohort)
    offset = whole_months_between("order_month", "cohort_month")
    return retention.select(
        surrogate_key("cohort_month", offset).alias("cohort_retention_key"),
        "cohort_month",
        offset.alias("months_since_first_order"),
        size.alias("cohort_size"),
        "active_customers",
        pct("active_customers", size).alias("retention_rate_pct"),
    )


def first_orders_by_month(orders: DataFrame) -> DataFrame:
    """Number of known customers whose first order time falls in each UTC month.

    The per-customer minimum is combined on the map side, so a customer with a
    third of all orders costs one row per map task.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_timestamp").alias("_first"))
        .where(F.col("_first").isNotNull())
        .groupBy(utc_month("_first").alias("_first_month"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )


def attach_new_customers(months: DataFrame, firsts: DataFrame, month_col: str = "order_month") -> DataFrame:
    """Add ``new_customer_orders`` to a frame of months carrying ``has_known_customer``.

    0 when the month's orders all come from returning customers; NULL when
    every order of the month is a guest order, and for the undated month.
    """
    joined = months.join(firsts, months[month_col] == firsts["_first_month"], "left")
    value = F.when(
        F.col("has_known_customer") & F.col(month_col).isNotNull(), F.coalesce("_new", F.lit(0))
    ).cast("bigint")
    return joined.withColumn("new_customer_orders", value).drop("_first_month", "_new")


def new_customers_by_month(orders: DataFrame) -> DataFrame:
    """Per month with orders: distinct customers whose first order time falls in it."""
    months = orders.groupBy(utc_month("order_timestamp").alias("order_month")).agg(
        F.max(F.col("customer_id").isNotNull()).alias("has_known_customer")
    )
    out = attach_new_customers(months, first_orders_by_month(orders))
    return out.select(F.col("order_month").alias("report_month"), "new_customer_orders")


# Fixed RFM thresholds: the least days since the last order, orders and
# revenue that earn each score from 5 down to 2; anything else scores 1.
RECENCY_MAX_DAYS = (90, 180, 365, 545)
FREQUENCY_MIN_ORDERS = (5, 4, 3, 2)
MONETARY_MIN_REVENUE = (300.0, 150.0, 75.0, 30.0)

#: Segment names by recency score, each for few, some and many orders (frequency 1-2, 3 and 4-5).
SEGMENT_NAMES = {
    1: ("hibernating", "at_risk", "cant_lose_them"),
    2: ("hibernating", "at_risk", "cant_lose_them"),
    3: ("about_to_sleep", "need_attention", "loyal_customers"),
    4: ("promising", "potential_loyalists", "loyal_customers"),
    5: ("new_customers", "potential_loyalists", "champions"),
}
SEGMENTS = tuple(sorted({name for names in SEGMENT_NAMES.values() for name in names}))


def _score(value, bounds, cmp) -> F.Column:
    expr = None
    for score, bound in zip((5, 4, 3, 2), bounds):
        cond = cmp(value, bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1))


def segment_of(r: F.Column, f: F.Column) -> F.Column:
    """The segment name of a recency and a frequency score (1 to 5 each)."""
    table = F.array(*[F.array(*map(F.lit, SEGMENT_NAMES[score])) for score in range(1, 6)])
    return F.element_at(F.element_at(table, r), F.greatest(F.least(f, F.lit(4)) - 1, F.lit(1)))


def rfm_segments(dimension: DataFrame, as_of: str | dt.date = "2020-12-31") -> DataFrame:
    """RFM scores from fixed thresholds, their total and a segment per known customer."""
    as_of_date = F.lit(str(as_of)).cast("date")
    days = F.datediff(as_of_date, utc_date("last_order_date")).cast("bigint")
    scored = dimension.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "cohort_month",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "is_repeat_customer",
        days.alias("days_since_last_order"),
        _score(days, RECENCY_MAX_DAYS, lambda v, b: v <= b).alias("recency_score"),
        _score(F.col("total_orders"), FREQUENCY_MIN_ORDERS, lambda v, b: v >= b)
        .alias("frequency_score"),
        _score(F.col("total_revenue"), MONETARY_MIN_REVENUE, lambda v, b: v >= b)
        .alias("monetary_score"),
    )
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scored.select(
        surrogate_key("customer_id").alias("customer_segment_key"),
        "customer_id",
        "cohort_month",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "is_repeat_customer",
        "days_since_last_order",
        r.cast("int").alias("recency_score"),
        f.cast("int").alias("frequency_score"),
        m.cast("int").alias("monetary_score"),
        (r + f + m).cast("int").alias("rfm_total"),
        segment_of(r, f).alias("customer_segment"),
    )


def approx_monthly_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per dated month (HyperLogLog++).

    Sketches merge on the map side, so the shuffle carries one small sketch
    per month and map task whatever the number of customers.
    """
    return (
        orders.where(F.col("order_timestamp").isNotNull())
        .groupBy(utc_month("order_timestamp").alias("report_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )

def acquisition_channels(orders: DataFrame) -> DataFrame:
    """Customers, repeat customers, orders and revenue by the channel of each customer's first order.

    Undated orders come last; among orders tied for first the smallest known channel
    counts. Channels are compared in lower case without outer spaces. Totals and first channels
    are aggregated apart, as in :func:`customer_lifetime`, and come out partitioned alike.
    """
    known = orders.where(F.col("customer_id").isNotNull())
    totals = known.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"), exact_sum("revenue").alias("revenue")
    )
    channel = F.nullif(F.lower(F.trim("channel")), F.lit(""))
    time = F.col("order_timestamp")
    first = F.min(F.struct(time.isNull(), time, channel.isNull(), channel.alias("channel")))
    won = known.groupBy("customer_id").agg(first.alias("first")).select("customer_id", "first.channel")
    agg = totals.join(won, "customer_id").groupBy("channel").agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.sum("orders").alias("total_orders"),
        exact_sum("revenue").alias("total_revenue"),
    )
    return agg.withColumn("repeat_share", F.col("repeat_customers") / F.col("customers")).withColumn(
        "revenue_per_customer", F.col("total_revenue") / F.col("customers")
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, orders, revenue and averages per RFM segment, with each segment's share.

    The shares need the total over all segments; the summary has at most ten
    rows, so the total is a window over the whole (tiny) summary.
    """
    agg = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_orders").alias("total_orders"),
        exact_sum("total_revenue").alias("total_revenue"),
        F.avg("rfm_total").alias("avg_rfm_total"),
    )
    everyone = Window.partitionBy()
    return agg.select(
        "customer_segment",
        "customers",
        "total_orders",
        "total_revenue",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        ratio("total_revenue", "customers").alias("revenue_per_customer"),
        F.round("avg_rfm_total", 2).alias("avg_rfm_total"),
        pct("customers", F.sum("customers").over(everyone)).alias("customer_share_pct"),
        pct("total_revenue", F.sum("total_revenue").over(everyone)).alias("revenue_share_pct"),
    )


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Lifetime-value curve: revenue per (cohort month, months since first order).

    Orders of known customers are first summed per (customer, UTC month),
    which bounds every customer to one row per month whatever their order
    count; a window per customer over those few rows finds the cohort. Per
    cohort and offset: customers active, revenue, and the cumulative revenue
    per cohort customer up to that offset. Undated orders are left out.
    """
    monthly = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("customer_id", utc_month("order_timestamp").alias("order_month"))
        .agg(exact_sum("revenue").alias("revenue"))
    )
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    offsets = monthly.select(
        cohort.alias("cohort_month"),
        whole_months_between("order_month", cohort).alias("months_since_first_order"),
        "customer_id",
        "revenue",
    )
    cells = offsets.groupBy("cohort_month", "months_since_first_order").agg(
        F.count(F.lit(1)).alias("active_customers"),
        exact_sum("revenue").alias("revenue"),
    )
    by_cohort = Window.partitionBy("cohort_month")
    running = by_cohort.orderBy("months_since_first_order").rowsBetween(Window.unboundedPreceding, 0)
    size = F.max(F.when(F.col("months_since_first_order") == 0, F.col("active_customers"))).over(by_cohort)
    return cells.select(
        surrogate_key("cohort_month", "months_since_first_order").alias("cohort_revenue_key"),
        "cohort_month",
        "months_since_first_order",
        size.alias("cohort_size"),
        "active_customers",
        "revenue",
        ratio(exact_sum("revenue", running), size).alias("cumulative_revenue_per_customer"),
    )
