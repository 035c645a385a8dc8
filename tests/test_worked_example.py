"""A hand-computed example across customers, cohorts, segments and the channel overview.

The seven orders, the ad costs and the retail week are made up for the test.
"""

from __future__ import annotations

import pytest

from storelens.operators import channels, customers, marketing, orders, staging
from tests.frames import d, raw, ts

ORDERS = [
    dict(order_id="o1", timestamp=ts("2019-01-31 10:00:00"), customer_id="A", revenue=30.0, quantity=1, state="NY"),
    dict(order_id="o2", timestamp=ts("2019-01-31 10:00:00"), customer_id="A", revenue=45.0, quantity=1, state="CA"),
    dict(order_id="o3", timestamp=ts("2019-02-01 00:00:00"), customer_id="A", revenue=75.0, quantity=1, state="NY"),
    dict(order_id="o4", timestamp=ts("2019-01-15 09:00:00"), customer_id="B", revenue=25.0, quantity=1, state="TX"),
    dict(order_id="o5", timestamp=ts("2019-02-14 08:00:00"), customer_id="C", revenue=20.0, quantity=1, state="FL"),
    dict(order_id="o6", timestamp=ts("2019-04-20 12:00:00"), customer_id="A", revenue=150.0, quantity=1, state="NY"),
    dict(order_id="o7", timestamp=ts("2019-05-10 12:00:00"), customer_id=None, revenue=50.0, quantity=1, state="WA"),
]


@pytest.fixture(scope="module")
def staged(spark):
    return staging.stage_orders(raw(spark, "shop_orders_core", ORDERS))


def test_customer_lifetime(staged):
    rows = {r.customer_id: r for r in customers.customer_lifetime(staged).collect()}
    assert len(rows) == 4 and None in rows
    a = rows["A"]
    assert (a.total_orders, a.total_revenue, a.avg_order_value) == (4, 300.0, 75.0)
    assert a.customer_lifetime_days == 79 and a.state == "CA" and a.is_repeat_customer


def test_first_order_flags(spark, staged):
    items = staging.stage_order_items(raw(spark, "shop_order_lines", []))
    facts = orders.order_facts(orders.orders_with_basket(staged, items), customers.customer_lifetime(staged))
    flags = {r.order_id: r.is_first_order for r in facts.collect()}
    assert flags == {"o1": True, "o2": True, "o3": False, "o4": True, "o5": True, "o6": False, "o7": None}


def test_cohort_retention(staged):
    got = sorted(
        (r.cohort_month.isoformat(), r.months_since_first_order, r.cohort_size, r.active_customers, r.retention_rate_pct)
        for r in customers.cohort_retention(staged).collect()
    )
    assert got == [
        ("2019-01-01", 0, 2, 2, 100.0),
        ("2019-01-01", 1, 2, 1, 50.0),
        ("2019-01-01", 3, 2, 1, 50.0),
        ("2019-02-01", 0, 1, 1, 100.0),
    ]


def test_rfm_segments(staged):
    dim = customers.customer_dimension(customers.customer_lifetime(staged))
    got = {
        r.customer_id: (r.days_since_last_order, r.recency_score, r.frequency_score, r.monetary_score, r.customer_segment)
        for r in customers.rfm_segments(dim, "2019-07-19").collect()
    }
    assert got == {
        "A": (90, 5, 4, 5, "champions"),
        "B": (185, 3, 1, 1, "about_to_sleep"),
        "C": (155, 4, 1, 1, "promising"),
    }


def test_channel_overview_and_growth(spark, staged):
    adsets = staging.stage_social_adsets(raw(spark, "social_adset_monthly", [
        dict(date=d("2019-01-01"), amount_spent_usd=40.0),
        dict(date=d("2019-02-01"), amount_spent_usd=0.0),
        dict(date=d("2019-03-01"), amount_spent_usd=99.0),
        dict(date=d("2019-04-01"), amount_spent_usd=60.0),
    ]))
    search = staging.stage_search_ads(raw(spark, "search_keyword_monthly", []))
    shopping = staging.stage_shopping_ads(raw(spark, "shopping_product_monthly", []))
    traffic = staging.stage_web_traffic(raw(spark, "web_traffic_monthly", []))
    retail = staging.stage_retail_sales(raw(spark, "retail_weekly", [
        dict(week_ending_date=d("2019-02-02"), total_sales_ty_dollars=5.0),
    ]))
    overview = channels.channel_overview(
        orders.store_months(staged),
        marketing.monthly_ad_performance(adsets, search, shopping),
        traffic,
        retail,
        customers.first_orders_by_month(staged),
    )
    rows = {r.report_month.isoformat()[:7]: r for r in overview.collect()}
    assert sorted(rows) == ["2019-01", "2019-02", "2019-04", "2019-05"]
    table = {
        m: (r.shopify_revenue, r.total_ad_spend, r.new_customer_orders, r.blended_roas, r.blended_cac,
            r.shopify_revenue_mix_pct)
        for m, r in rows.items()
    }
    assert table == {
        "2019-01": (100.0, 40.0, 2, 2.5, 20.0, 100.0),
        "2019-02": (95.0, 0.0, 1, None, 0.0, 95.0),
        "2019-04": (150.0, 60.0, 0, 2.5, None, 100.0),
        "2019-05": (50.0, None, None, None, None, 100.0),
    }
    growth = {r.report_month.isoformat()[:7]: (r.shopify_revenue_mom_pct, r.ad_spend_mom_pct)
              for r in channels.monthly_growth(overview).collect()}
    assert growth == {
        "2019-01": (None, None),
        "2019-02": (-5.0, -100.0),
        "2019-04": (57.89, None),
        "2019-05": (-66.67, None),
    }
