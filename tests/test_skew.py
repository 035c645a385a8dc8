"""A customer holding a third of all orders is split across tasks, and results stay exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.operators import customers, orders, staging
from storelens.sources.raw import RawTables


@pytest.fixture()
def skew_conf(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer_join_is_split(spark, sf_small, skew_conf, capsys):
    staged = staging.stage_orders(RawTables(spark, sf_small).shop_orders_core)
    n = staged.count()
    # Half of the rows are re-assigned to one made-up shared account, a third of the result.
    hot = staged.where(F.col("order_id").isNotNull()).withColumn("customer_id", F.lit("hot-account"))
    skewed = staged.unionByName(hot.limit(n // 2))
    items = staging.stage_order_items(RawTables(spark, sf_small).shop_order_lines)
    facts = orders.order_facts(orders.orders_with_basket(skewed, items), customers.customer_lifetime(skewed))
    rows = facts.where(F.col("customer_id") == "hot-account").agg(
        F.count(F.lit(1)).alias("n"), F.max("customer_total_orders").alias("orders")
    ).first()
    assert rows.n == n // 2 and rows.orders > 0
    assert len(facts.collect()) == n + n // 2
    capsys.readouterr()
    facts.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan
