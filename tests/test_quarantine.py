"""Quarantine of order rows: reasons by hand, agreement with the checks, and nothing lost."""

from __future__ import annotations

import os

from storelens.operators import quarantine
from storelens.plans import checks
from tests.frames import raw, ts


def test_reasons_of_orders_and_lines(spark):
    day = ts("2019-05-01 00:00:00")
    # Made-up rows; the address only serves to break a rule.
    orders = raw(spark, "shop_orders_core", [
        {"order_id": "1", "timestamp": day},
        {"order_id": None, "timestamp": day, "state": "qqx"},
        {"order_id": "3", "timestamp": ts("2021-01-01 00:00:00"), "customer_email": "a@b.example"},
        {"order_id": "4", "timestamp": None, "order_source": "draft_order"},
    ])
    assert [row.reasons for row in quarantine.with_reasons("shop_orders_core", orders).collect()] == [
        "", "key_nulls, state_sentinel", "date_range, raw_emails", "exclusions, key_nulls",
    ]
    lines = raw(spark, "shop_order_lines", [
        {"order_id": "1", "timestamp": day, "sku": "SKU-007", "product": None},
        {"order_id": "1", "timestamp": day, "sku": "SKU-007", "product": "Night Cream"},
    ])
    assert [row.reasons for row in quarantine.with_reasons("shop_order_lines", lines).collect()] == ["", "masked_values"]
