"""Baskets, acquisition channels and feed volumes, worked out by hand from a few made-up rows."""

from __future__ import annotations

import pytest

from storelens.operators import baskets, customers, monitoring, staging
from storelens.plans import jobs
from tests.compare import assert_same_rows, oracle_rows, read_sql
from tests.frames import d, raw, ts


def test_affinity_counts_baskets_not_lines(spark):
    lines = [
        ("1", "A"), ("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("3", "A"), ("4", "C"),
        ("5", None), (None, "A"), (None, "B"),
    ]
    items = staging.stage_order_items(raw(spark, "shop_order_lines", [
        {"order_id": order, "normalized_sku": sku} for order, sku in lines
    ]))
    assert [tuple(row) for row in baskets.product_affinity(items).collect()] == [
        ("A", "B", 3, 2, 2, 2 / 4, 2 / 3, 2 / 2, 2 * 4 / (3 * 2))
    ]


def test_customers_belong_to_the_channel_of_their_first_order(spark):
    rows = [
        ("ann", "1", ts("2019-01-02 00:00:00"), " Email ", 10.0),
        ("ann", "2", ts("2019-01-03 00:00:00"), "ads", 5.0),
        ("bob", "3", ts("2019-02-01 00:00:00"), None, None),
        ("bob", "4", ts("2019-02-01 00:00:00"), "email", 1.0),
        ("eve", "5", None, "ads", 2.0),
        ("eve", None, ts("2020-01-01 00:00:00"), "  ", 2.0),
        (None, "6", ts("2019-01-01 00:00:00"), "ads", 99.0),
    ]
    keys = ("customer_id", "order_id", "timestamp", "channel", "revenue")
    staged = staging.stage_orders(raw(spark, "shop_orders_core", [dict(zip(keys, row)) for row in rows]))
    found = {row.channel: tuple(row)[1:] for row in customers.acquisition_channels(staged).collect()}
    assert found == {"email": (2, 2, 4, 16.0, 1.0, 8.0), None: (1, 0, 1, 4.0, 0.0, 4.0)}


def test_unusual_days_are_flagged(spark):
    days = {1: 2, 2: 2, 3: 2, 4: 3, 5: 2, 6: 30}  # rows by day of January; the 7th has none
    rows = [{"date": d(f"2019-01-{day:02d}")} for day, n in days.items() for _ in range(n)]
    feed = raw(spark, "ad_spend_daily", [*rows, {"date": None}, {"date": d("2018-12-31")}])
    found = monitoring.monitor_daily_volume(
        {"ad_spend_daily": feed}, {"ad_spend_daily": ("date", "2019-01-01", "2019-01-07")}, window=3
    ).orderBy("report_date").collect()
    assert [row.row_count for row in found] == [2, 2, 2, 3, 2, 30, 0]
    assert [row.status for row in found] == ["TRAINING"] * 3 + ["ANOMALY", "OK", "ANOMALY", "OK"]
    assert [row.expected_rows for row in found][:5] == [None, None, None, 2.0, 7 / 3]
    assert found[3].score is None and found[5].score == pytest.approx((30 - 7 / 3) / (1 / 3) ** 0.5)


@pytest.mark.parametrize("name", ["product_affinity", "acquisition_channels"])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables)
    columns, expected = oracle_rows(tables, read_sql(name))
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, name)


def test_every_day_of_every_feed_has_a_row(spark, odd_dir):
    volume = jobs.monitor_daily_volume(spark, odd_dir)
    days = {row.table_name: row["count"] for row in volume.groupBy("table_name").count().collect()}
    assert days == {
        "shop_orders": 731, "shop_orders_core": 731, "shop_order_lines": 731,
        "social_campaign_daily": 366, "social_account_daily": 365, "ad_spend_daily": 731,
    }
