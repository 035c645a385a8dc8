"""Relations that must hold between models on the real test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.operators import customers, orders, staging
from storelens.plans import jobs
from storelens.sources.raw import RawTables


def test_revenue_totals_agree(spark, sf_small):
    row = jobs.revenue_reconciliation(spark, sf_small).first()
    assert row.agree and row.fact_rows == row.order_rows


def test_offset_zero_retention_is_full_and_cohorts_match_new_customers(spark, sf_small):
    retention = jobs.cohort_retention(spark, sf_small)
    zero = retention.where(F.col("months_since_first_order") == 0)
    assert {r.retention_rate_pct for r in zero.collect()} == {100.0}
    sizes = {r.cohort_month: r.cohort_size for r in zero.collect()}
    new = {r.report_month: r.new_customer_orders
           for r in jobs.new_customers_by_month(spark, sf_small).collect() if r.report_month in sizes}
    assert new == sizes


def test_new_customers_sum_to_dated_customers(spark, sf_small):
    total = jobs.new_customers_by_month(spark, sf_small).agg(F.sum("new_customer_orders")).first()[0]
    staged = jobs.stage_orders(spark, sf_small)
    dated = staged.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    assert total == dated.select("customer_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    raw = RawTables(spark, sf_small)
    staged = staging.stage_orders(raw.shop_orders_core)
    one = customers.customer_lifetime(staged.coalesce(1)).collect()
    many = customers.customer_lifetime(staged.repartition(13, "order_id")).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
    one = orders.monthly_revenue(staged.coalesce(1)).collect()
    many = orders.monthly_revenue(staged.repartition(7)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_approximate_customers_within_five_percent(spark, sf_small):
    approx = {r.report_month: r.approx_customers for r in jobs.approx_monthly_customers(spark, sf_small).collect()}
    staged = jobs.stage_orders(spark, sf_small).where(F.col("order_timestamp").isNotNull())
    exact = {
        r.m: r.n for r in staged.groupBy(F.trunc(F.to_date("order_timestamp"), "month").alias("m"))
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_order_facts_keep_every_order_row(spark, sf_small):
    assert jobs.order_facts(spark, sf_small).count() == jobs.stage_orders(spark, sf_small).count()


def test_cohort_revenue_agrees_with_retention_and_orders(spark, sf_small):
    curve = {(r.cohort_month, r.months_since_first_order): r for r in jobs.cohort_revenue(spark, sf_small).collect()}
    retention = {(r.cohort_month, r.months_since_first_order): r.active_customers
                 for r in jobs.cohort_retention(spark, sf_small).collect() if r.months_since_first_order is not None}
    assert {k: r.active_customers for k, r in curve.items()} == retention
    staged = jobs.stage_orders(spark, sf_small).where(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    total = staged.agg(F.sum(F.col("revenue").cast("decimal(38,6)"))).first()[0]
    assert abs(sum(r.revenue for r in curve.values()) - float(total)) < 1e-6
