"""Model rows worked out by hand from a few made-up raw rows."""

from __future__ import annotations

import pytest

from storelens.operators import channels, customers, marketing, orders, staging
from tests.frames import d, raw, ts

#: Segment by recency score (rows 1 to 5) and frequency score (columns 1 to 5).
SEGMENTS = """
hibernating    hibernating    at_risk             cant_lose_them  cant_lose_them
hibernating    hibernating    at_risk             cant_lose_them  cant_lose_them
about_to_sleep about_to_sleep need_attention      loyal_customers loyal_customers
promising      promising      potential_loyalists loyal_customers loyal_customers
new_customers  new_customers  potential_loyalists champions       champions
"""


def test_every_score_pair_has_its_segment(spark):
    expected = {(r, f): name for r, row in enumerate(SEGMENTS.split("\n")[1:-1], 1) for f, name in enumerate(row.split(), 1)}
    scores = spark.createDataFrame(list(expected), "r int, f int")
    found = scores.select("r", "f", customers.segment_of(scores.r, scores.f)).collect()
    assert {(row[0], row[1]): row[2] for row in found} == expected


def _orders(spark, rows):
    keys = ("order_id", "customer_id", "timestamp", "revenue", "quantity")
    return staging.stage_orders(raw(spark, "shop_orders_core", [dict(zip(keys, row)) for row in rows]))


def test_new_customers_and_retention(spark):
    staged = _orders(spark, [
        ("1", "ann", ts("2019-01-05 10:00:00"), 10.0, 1),
        ("2", "ann", ts("2019-03-01 00:00:00"), 20.0, 1),
        ("3", "bob", ts("2019-01-31 23:59:59"), 5.0, 1),
        ("4", None, ts("2019-02-10 12:00:00"), 7.0, 1),
        ("5", "eve", None, 7.0, 1),
    ])
    new = {r.report_month: r.new_customer_orders for r in customers.new_customers_by_month(staged).collect()}
    assert new == {d("2019-01-01"): 2, d("2019-02-01"): None, d("2019-03-01"): 0, None: None}
    curve = {r.months_since_first_order: tuple(r)[3:] for r in customers.cohort_revenue(staged).collect()}
    assert curve == {0: (2, 2, 15.0, 7.5), 2: (2, 1, 20.0, 17.5)}


def test_counting_order_facts_reads_few_columns(spark, sf_tiny):
    from storelens.plans import jobs

    plan = jobs.order_facts(spark, sf_tiny).select("customer_id")._jdf.queryExecution().executedPlan().toString()
    widest = max((line.count(":") for line in plan.split("\n") if "ReadSchema" in line), default=0)
    assert 0 < plan.count("ReadSchema") and "cancel_reason" not in plan and "metro" not in plan and widest < 25


@pytest.mark.parametrize("stage, table", [("social_campaigns", "social_campaign_daily"), ("social_account", "social_account_daily")])
def test_staged_social_rows_keep_their_figures(spark, stage, table):
    rows = raw(spark, table, [{"reporting_starts": d("2020-02-01"), "amount_spent_usd": 12.5, "impressions": 1000}])
    staged = getattr(staging, f"stage_{stage}")(rows).first().asDict()
    assert 12.5 in staged.values() and 1000 in staged.values() and d("2020-02-01") in staged.values()
