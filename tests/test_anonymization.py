"""Masked exports keep rows and joins and hold no clear text. Addresses and products are made up for the test."""

import os

import pytest

from storelens.operators import quality
from storelens.plans.anonymization import anonymize_exports
from storelens.sources.schemas import RAW_TABLES
from tests.frames import raw

ORDERS = [
    {"order_id": "1", "customer_email": "Ann@example.com "},
    {"order_id": "2", "customer_email": "ann@example.com"},
    {"order_id": "3", "customer_email": "bob@example.com"},
    {"order_id": "4", "customer_email": "LumiVera guest"},
    {"order_id": "4", "customer_email": None},
]
LINES = [
    {"order_id": "1", "customer_email": "ANN@example.com", "sku": "SKU-12", "product": "Night cream"},
    {"order_id": "2", "sku": "Night cream", "product": "Lumivera oil"},
    {"order_id": "3", "sku": "SKU-12\n", "product": ""},
]


@pytest.fixture()
def exports(spark, scratch_dir):
    rows = {"shop_orders": ORDERS, "shop_order_lines": LINES}
    for name in RAW_TABLES:
        raw(spark, name, rows.get(name, [])).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_only_changed_columns_are_read_for_the_report(spark, exports, capsys):
    report = anonymize_exports(spark, exports, os.path.join(exports, "masked"))
    capsys.readouterr()
    report.explain()
    scans = [line for line in capsys.readouterr().out.split("\n") if "FileScan" in line]
    read = [line.split("ReadSchema: ")[1] for line in scans]
    assert read == ["struct<customer_email:string>", "struct<customer_email:string,sku:string,product:string>"]
