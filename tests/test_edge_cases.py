"""Edge cases of baskets, scores, ratios and keys, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from storelens.functions.columns import KEY_NULL_MARKER, pct, ratio, surrogate_key, utc_date
from storelens.operators import customers, marketing, orders, staging
from storelens.operators.dimensions import calendar, date_spine, product_dimension
from tests.frames import d, raw, ts


def test_basket_families_sorted_distinct_and_null_cases(spark):
    o = staging.stage_orders(raw(spark, "shop_orders_core", [
        dict(order_id="1"), dict(order_id="2"), dict(order_id="3"), dict(order_id=None),
    ]))
    li = staging.stage_order_items(raw(spark, "shop_order_lines", [
        dict(order_id="1", product_family="b", quantity=1, revenue=1.0),
        dict(order_id="1", product_family="a", quantity=2, revenue=2.0),
        dict(order_id="1", product_family="a", quantity=3, revenue=3.0),
        dict(order_id="1", product_family=None, quantity=4, revenue=4.0),
        dict(order_id="2", product_family=None, quantity=1, revenue=1.5),
        dict(order_id=None, product_family="z", quantity=9, revenue=9.0),
    ]))
    got = {r.order_id: tuple(r[c] for c in orders.BASKET_MEASURES)
           for r in orders.orders_with_basket(o, li).collect()}
    assert got["1"] == (4, 2, "a, b", 10, 10.0)
    assert got["2"] == (1, 0, None, 1, 1.5)
    assert got["3"] == (None, None, None, None, None)
    assert got[None] == (None, None, None, None, None)


def test_same_order_id_twice_counts_once_and_sums_twice(spark):
    o = staging.stage_orders(raw(spark, "shop_orders_core", [
        dict(order_id="x", timestamp=ts("2019-03-01 10:00:00"), revenue=10.0, quantity=1),
        dict(order_id="x", timestamp=ts("2019-03-01 10:00:00"), revenue=10.0, quantity=1),
    ]))
    (row,) = orders.daily_revenue(o).collect()
    assert (row.order_count, row.revenue, row.quantity, row.avg_order_value) == (1, 20.0, 2, 20.0)


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2019-01-01 02:00:00"),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("t")).first()[0] == d("2019-01-01")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_rfm_score_boundaries(spark):
    rows = []
    for i, (days, n_orders, revenue) in enumerate([
        (90, 5, 300.0), (91, 4, 299.99), (180, 4, 150.0), (181, 3, 149.99),
        (365, 3, 75.0), (366, 2, 74.99), (545, 2, 30.0), (546, 1, 29.99), (-3, 1, None),
    ]):
        rows.append((f"c{i}", d("2020-12-31") - dt.timedelta(days=days), n_orders, revenue))
    dim = spark.createDataFrame(rows, "customer_id string, last date, total_orders long, total_revenue double")
    dim = dim.select(
        "customer_id", F.col("last").cast("timestamp").alias("last_order_date"), "total_orders", "total_revenue",
        F.lit(None).cast("date").alias("cohort_month"), F.lit(None).cast("double").alias("avg_order_value"),
        F.lit(None).cast("boolean").alias("is_repeat_customer"),
    )
    got = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score)
           for r in customers.rfm_segments(dim).collect()}
    assert got["c0"] == (5, 5, 5) and got["c1"] == (4, 4, 4)
    assert got["c2"] == (4, 4, 4) and got["c3"] == (3, 3, 3)
    assert got["c4"] == (3, 3, 3) and got["c5"] == (2, 2, 2)
    assert got["c6"] == (2, 2, 2) and got["c7"] == (1, 1, 1)
    assert got["c8"] == (5, 1, 1)


def test_all_ten_segments_reachable(spark):
    pairs = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(pairs, "r int, f int")
    names = {row[0] for row in df.select(customers.segment_of(F.col("r"), F.col("f"))).collect()}
    assert names == set(customers.SEGMENTS)


def test_ratio_and_pct_null_rules(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (1.0, None), (1.0, 3.0), (2.675, 1.0), (-1.005, 1.0)],
                               "a double, b double")
    got = [tuple(r) for r in df.select(ratio("a", "b"), pct("a", "b")).collect()]
    assert got[:3] == [(None, None)] * 3
    assert got[3] == (0.33, 33.33)
    assert got[4][0] == 2.68 and got[5][0] == -1.01


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame([("a", None, d("2019-01-01"))], "x string, y string, z date")
    (key,) = df.select(surrogate_key("x", "y", "z")).first()
    assert key == hashlib.md5(f"a-{KEY_NULL_MARKER}-2019-01-01".encode()).hexdigest()


def test_search_ratios_null_on_zero_denominators(spark):
    s = staging.stage_search_ads(raw(spark, "search_keyword_monthly", [
        dict(month=d("2019-01-01"), keyword_category="k", cost=0.0, impressions=0, conversions=0.0, conv_value=5.0),
        dict(month=d("2019-01-01"), keyword_category="k ", cost=10.0, impressions=1000, conversions=4.0, conv_value=30.0),
    ]))
    got = {r.keyword_category: r for r in marketing.search_performance(s).collect()}
    zero = got["k"]
    assert zero.cpm is None and zero.conversion_value_per_cost is None and zero.cost_per_conversion is None
    other = got["k "]
    assert (other.cpm, other.conversion_value_per_cost, other.cost_per_conversion) == (10.0, 3.0, 2.5)


def test_daily_spend_platform_columns(spark):
    sp = staging.stage_ad_spend(raw(spark, "ad_spend_daily", [
        dict(platform="facebook", date=d("2019-01-01"), spend=10.0),
        dict(platform="Facebook", date=d("2019-01-01"), spend=5.0),
        dict(platform="tiktok", date=d("2019-01-01"), spend=1.0),
    ]))
    o = staging.stage_orders(raw(spark, "shop_orders_core", []))
    (row,) = marketing.daily_ad_performance(sp, orders.daily_revenue(o)).collect()
    assert (row.total_ad_spend, row.facebook_spend, row.google_spend, row.bing_spend) == (16.0, 10.0, 0.0, 0.0)
    assert row.shopify_revenue is None and row.blended_roas is None


def test_audience_two_dates_in_one_month_stay_apart(spark):
    a = staging.stage_social_adsets(raw(spark, "social_adset_monthly", [
        dict(date=d("2019-03-01"), audience_type="broad", amount_spent_usd=1.0),
        dict(date=d("2019-03-15"), audience_type="broad", amount_spent_usd=2.0),
    ]))
    rows = marketing.audience_performance(a).collect()
    assert len(rows) == 2 and {r.report_month for r in rows} == {d("2019-03-01")}


def test_product_dimension_takes_minimum_per_column(spark):
    lookup = raw(spark, "product_map", [
        dict(anonymized_product_code="P", anonymized_base_product_id="1", anonymized_variant_id=None, is_bundle=True),
        dict(anonymized_product_code="P", anonymized_base_product_id="2", anonymized_variant_id="9", is_bundle=False),
    ])
    (row,) = product_dimension(lookup).collect()
    assert (row.anonymized_base_product_id, row.anonymized_variant_id, row.is_bundle) == ("1", "9", False)


def test_calendar_default_span(spark):
    bounds = spark.createDataFrame([(d("2019-01-01"), d("2021-01-01"))], "start date, end date")
    cal = calendar(date_spine(bounds))
    assert cal.count() == 731
    row = cal.where(F.col("date_day") == d("2020-02-29")).first()
    assert (row.day_of_week_num, row.day_of_week_name, row.is_weekend, row.year_quarter) == (7, "Saturday", True, "2020-Q1")


def test_zoneless_export_timestamps_are_read_as_utc(spark):
    raw_orders = raw(spark, "shop_orders_core", [dict(order_id="1", timestamp=ts("2019-01-01 02:00:00"))])
    ntz = raw_orders.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        (row,) = orders.daily_revenue(staging.stage_orders(ntz)).collect()
        assert row.order_date == d("2019-01-01")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
