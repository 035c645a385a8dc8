"""Models over order histories against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators import attribution, histories, retention, staging, summaries
from storelens.plans import insights, updates
from tests.frames import d, raw, ts


@pytest.fixture(scope="module")
def staged(spark, sf_small):
    return staging.stage_orders(spark.read.parquet(f"{sf_small}/shop_orders_core.parquet")).cache()


def _by_customer(staged, column, clean):
    """Each customer's smallest value at every order time, in order; times without one are left out by ``clean``."""
    times = defaultdict(dict)
    for row in staged.select("customer_id", "order_timestamp", column).collect():
        value = clean(row[column])
        if row.customer_id is not None and row.order_timestamp is not None and value is not False:
            of_time = times[row.customer_id].setdefault(row.order_timestamp, [])
            of_time.append(value)
    return {c: [(at, min((v for v in of[at] if v is not None), default=None)) for at in sorted(of)] for c, of in times.items()}


def test_state_periods_follow_the_orders(staged):
    histories_of = _by_customer(staged, "state", lambda s: (s or "").strip(" ").upper() or False)
    expected = set()
    for customer, times in histories_of.items():
        times = [(at, s) for at, s in times if s != histories.DEFAULT_STATE_SENTINEL]
        starts = [(at, s) for k, (at, s) in enumerate(times) if k == 0 or times[k - 1][1] != s]
        ends = [at for at, _ in starts[1:]] + [None]
        expected |= {(customer, s, at, end, end is None) for (at, s), end in zip(starts, ends)}
    found = [tuple(row) for row in histories.customer_state_history(staged).collect()]
    assert len(found) == len(expected) > 1000 and set(found) == expected


def test_states_worked_out_by_hand(spark):
    rows = [("a", "2019-01-31", "ny "), ("a", "2019-02-01", "NY"), ("a", "2019-05-01", ""), ("a", "2019-05-02", "ca"),
            ("a", "2019-05-02", "AZ"), ("a", "2020-01-01", "NY"), (None, "2019-01-01", "NY"), ("b", "2019-01-01", None)]
    orders = raw(spark, "shop_orders_core", [{"customer_id": c, "timestamp": ts(at), "state": s} for c, at, s in rows])
    found = histories.customer_state_history(staging.stage_orders(orders)).orderBy("valid_from").collect()
    assert [tuple(row)[1:] for row in found] == [
        ("NY", ts("2019-01-31"), ts("2019-05-02"), False), ("AZ", ts("2019-05-02"), ts("2020-01-01"), False), ("NY", ts("2020-01-01"), None, True)
    ]


def test_further_orders_equal_a_long_walk_through_the_counts(staged):
    steps = defaultdict(Counter)
    for times in _by_customer(staged, "channel", lambda c: (c or "").strip(" ").lower() or None).values():
        for k, (_, channel) in enumerate(times):
            steps[channel][times[k + 1][1] if k + 1 < len(times) else "no further order"] += 1
    worth = dict.fromkeys(steps, 0.0)
    for _ in range(500):
        worth = {
            c: sum(n * (1 + worth[after]) for after, n in found.items() if after != "no further order") / sum(found.values())
            for c, found in steps.items()
        }
    rows = histories.channel_return_value(staged).collect()
    assert {row.channel: row.orders for row in rows} == {c: sum(found.values()) for c, found in steps.items()}
    assert all(abs(row.expected_further_orders - worth[row.channel]) < 1e-6 for row in rows)
    assert histories.channel_return_value(staged.where("false")).count() == 0


def test_scores_rank_returning_customers_and_ignore_later_orders(staged):
    scored = retention.repeat_purchase_scores(staged).toPandas()
    ranks, returned = scored["return_probability"].rank(), scored["returned"]
    pairs = returned.sum() * (~returned).sum()
    assert (ranks[returned].sum() - returned.sum() * (returned.sum() + 1) / 2) / pairs >= 0.53
    assert len(scored) > 1000 and scored["return_probability"].between(0, 1).all()
    earlier = retention.repeat_purchase_scores(staged.where("order_timestamp < '2020-10-03'")).toPandas()
    both = scored.merge(earlier, on="customer_id", suffixes=("", "_early"))
    assert len(both) == len(scored) == len(earlier) and not earlier["returned"].any()
    assert (both["return_probability"] == both["return_probability_early"]).all()
    assert (both["orders_before"] == both["orders_before_early"]).all()


def test_known_effects_of_spend_are_recovered(spark):
    """Revenue made up for the test: 100 a day, 2 per dollar on bing and 0.5 on facebook, of which 0.6 is left each day."""
    rng = random.Random(4)
    days = [dt.date(2019, 1, 1) + dt.timedelta(k) for k in range(120)]
    spend = [(p, day, float(rng.randrange(50))) for day in days for p in ("bing", "facebook")] + [("other", days[0], 9.0)]
    carried, orders = {"bing": 0.0, "facebook": 0.0}, []
    for k, day in enumerate(days):
        for p, cost in zip(carried, (spend[2 * k][2], spend[2 * k + 1][2])):
            carried[p] = cost + 0.6 * carried[p]
        orders.append({"timestamp": ts(f"{day}"), "revenue": 100 * day.month + 2 * carried["bing"] + 0.5 * carried["facebook"]})
    costs = staging.stage_ad_spend(raw(spark, "ad_spend_daily", [{"platform": p, "date": day, "spend": s} for p, day, s in spend]))
    staged = staging.stage_orders(raw(spark, "shop_orders_core", orders))
    found = {r.platform: r for r in attribution.spend_carryover(staged, costs, "2019-01-01", "2019-04-30").collect()}
    assert found["bing"].decay == 0.6 and found["google_ads"].same_day_effect is None and found["pinterest"].total_spend == 0
    assert np.isclose(found["bing"].same_day_effect, 2) and np.isclose(found["facebook"].total_effect, 0.5 / 0.4)
    twice = costs.unionByName(costs.where("platform = 'bing'").withColumn("platform", F.lit("pinterest")))
    assert all(r.same_day_effect is None for r in attribution.spend_carryover(staged, twice, "2019-01-01", "2019-04-30").collect())


def test_quantiles_lie_within_one_percent_of_their_rank(spark, sf_small, staged, scratch_dir):
    periods = defaultdict(list)
    for row in staged.where("revenue is not null and order_timestamp is not null").collect():
        periods["month", row.order_timestamp.date().replace(day=1)].append(row.revenue)
        periods["year", row.order_timestamp.date().replace(month=1, day=1)].append(row.revenue)
    rows = insights.order_value_quantiles(spark, sf_small, scratch_dir).collect()
    assert len(rows) == 6 * len(periods)
    for row in rows:
        values = np.array(periods[row.period_type, row.period_start])
        assert row.order_rows == len(values) and row.order_value in values
        assert (values < row.order_value).mean() <= row.fraction + 0.01 and (values <= row.order_value).mean() >= row.fraction - 0.01


def test_shared_customers_lie_within_three_percent(spark, sf_small, staged, scratch_dir):
    of = defaultdict(set)
    for row in staged.where("customer_id is not null and order_timestamp is not null and trim(channel) <> ''").collect():
        of[row.order_timestamp.year, row.channel.strip(" ").lower()].add(row.customer_id)
    rows = insights.channel_customer_overlap(spark, sf_small, scratch_dir).collect()
    assert {(r.year, r.channel_a, r.channel_b) for r in rows} == {(y, a, b) for y, a in of for z, b in of if y == z and a < b}
    for row in rows:
        a, b = of[row.year, row.channel_a], of[row.year, row.channel_b]
        for found, exact in ((row.customers_a, a), (row.customers_b, b), (row.customers_both, a & b)):
            assert found >= 0 and abs(found - len(exact)) <= 0.03 * len(a | b)


def test_copies_of_rows_are_counted(spark):
    rows = {"a": (1, None), "b": (2, d("2020-01-01"))}
    frame = lambda names: spark.createDataFrame([rows[n] for n in names], "id long, day date")
    found = updates.changed_rows(frame("aaab"), frame("abb")).collect()
    assert {(r.id, r.rows_added, r.rows_removed) for r in found} == {(1, 0, 2), (2, 1, 0)}
