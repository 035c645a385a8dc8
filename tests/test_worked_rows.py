"""Facts, declared tests and raw-data checks with exact results worked out by hand."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from storelens.operators import channels, marketing, model_tests, orders, quality, staging
from tests.frames import d, raw


def _key(*values):
    return hashlib.md5("-".join(values).encode()).hexdigest()


def test_shopping_ads_per_month_and_item(spark):
    month = {"month": d("2020-03-01"), "item_id": "SKU-001"}
    rows = [
        month | {"product_type_level1": "serum", "cost": 10.0, "impressions": 1000, "conversions": 1.5, "conv_value": 30.0},
        month | {"product_type_level1": "cream", "cost": 2.5, "impressions": 250, "conversions": 1.0, "conv_value": 1.0},
        month | {"item_id": None, "cost": 1.0, "impressions": 0, "conversions": 0.0},
    ]
    staged = staging.stage_shopping_ads(raw(spark, "shopping_product_monthly", rows))
    assert (staged.first().report_month, staged.first().conversion_value) == (d("2020-03-01"), 30.0)
    found = {r.item_id: tuple(r) for r in marketing.shopping_performance(staged).collect()}
    assert found["SKU-001"] == (_key("2020-03-01", "SKU-001"), d("2020-03-01"), "SKU-001", "cream", 12.5, 1250, 10.0, 2.5, 31.0, 2.48, 5.0)
    assert found[None][4:] == (1.0, 0, None, 0.0, None, None, None)


def test_traffic_retail_and_lines_keep_their_figures(spark):
    traffic = raw(spark, "web_traffic_monthly", [{"source_medium": "google / cpc", "month_of_year": d("2019-05-01"), "users": 7, "sessions": 9}])
    fact = marketing.web_traffic_facts(staging.stage_web_traffic(traffic)).first()
    assert fact[:5] == (_key("2019-05-01", "google / cpc"), "google / cpc", d("2019-05-01"), 7, 9)
    weeks = raw(spark, "retail_weekly", [{"week_ending_date": d("2019-01-05"), "upc": "123", "retail_price": 9.5}] * 2)
    facts = channels.retail_weekly_facts(staging.stage_retail_sales(weeks)).collect()
    assert [(r.retail_weekly_sales_key, r.retail_price) for r in facts] == [(_key("2019-01-05", "123"), 9.5)] * 2
    lines = raw(spark, "shop_order_lines", [{"order_id": "1", "base_product_id": "b", "variant_id": "v", "quantity": 2, "revenue": 5.0}])
    line = orders.order_item_facts(staging.stage_order_items(lines)).first()
    assert (line.order_item_key, line.quantity, line.revenue) == (_key("1", "b", "v"), 2, 5.0)
    assert "mapping_notes" not in line.asDict() and "normalized_sku" not in line.asDict()


def test_social_rows_of_both_grains_are_stacked(spark):
    day = {"reporting_starts": d("2020-02-01"), "reporting_ends": d("2020-02-01")}
    campaigns = raw(spark, "social_campaign_daily", [day | {"campaign_name": "spring", "amount_spent_usd": 3.0, "cpm_usd": 1.5}])
    account = raw(spark, "social_account_daily", [day | {"account_name": "store", "amount_spent_usd": 4.0, "reach": 8}])
    unified = marketing.unify_social_daily(staging.stage_social_campaigns(campaigns), staging.stage_social_account(account))
    facts = {r.source_granularity: r for r in marketing.social_daily_facts(unified).collect()}
    assert (facts["campaign"].campaign_name, facts["campaign"].amount_spent_usd, facts["campaign"].cpm_usd) == ("spring", 3.0, 1.5)
    assert (facts["account"].campaign_name, facts["account"].reach, facts["account"].cpm_usd) == ("account_level_aggregate", 8, None)
    assert facts["campaign"].facebook_ads_daily_key == _key("2020-02-01", "spring", "campaign")


def test_declared_tests_count_their_failures(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), (None, 2), ("b", 3), ("c", None)], "k string, n int")
    parents = spark.createDataFrame([("a",), ("c",), (None,)], "id string")

    def outcome(frame):
        return [(r.column_name, r.failures, r.status) for r in frame.collect()]

    assert outcome(model_tests.expect_not_null(rows, "t", ["k", "n"])) == [("k", 1, "FAIL"), ("n", 1, "FAIL")]
    assert outcome(model_tests.expect_not_null(rows.where("n = 3"), "t", ["k"])) == [("k", 0, "PASS")]
    assert outcome(model_tests.expect_unique(rows, "t", "k")) == [("k", 1, "FAIL")]
    assert outcome(model_tests.expect_unique(rows.where("n = 3 or k is null"), "t", "k")) == [("k", 0, "PASS")]
    assert outcome(model_tests.expect_accepted_values(rows, "t", "k", ["a"])) == [("k", 2, "FAIL")]
    assert outcome(model_tests.expect_accepted_values(rows, "t", "k", ["a"], F.col("n") < 3)) == [("k", 0, "PASS")]
    assert outcome(model_tests.expect_relationship(rows, "t", "k", parents, "id")) == [("k", 1, "FAIL")]
    assert outcome(model_tests.expect_relationship(rows.where("k = 'a'"), "t", "k", parents, "id")) == [("k", 0, "PASS")]


def test_raw_checks_count_their_violations(spark):
    full = raw(spark, "shop_orders", [{"order_id": "1"}, {"order_id": None}, {"order_id": "1"}])

    def outcome(frame):
        return [(r.observed, r.expected, r.status) for r in frame.collect()]

    assert outcome(quality.check_row_counts({"o": full}, {"o": 3})) == [("3", "3", "PASS")]
    assert outcome(quality.check_row_counts({"o": full}, {"o": 2})) == [("3", "2", "FAIL")]
    assert outcome(quality.check_key_nulls({"o": full}, {"o": ["order_id"]})) == [("1", "0", "FAIL")]
    assert outcome(quality.check_key_nulls({"o": full.where("order_id = '1'")}, {"o": ["order_id"]})) == [("0", "0", "PASS")]
    assert outcome(quality.check_core_subset_size(full.limit(2), full)) == [("2", "<= 3", "PASS")]
    assert outcome(quality.check_core_subset_size(full, full.limit(2))) == [("3", "<= 2", "FAIL")]
    names = [{"normalized_product_name": n} for n in ("Product-001", "Product-009", "Product-009", None)]
    lines, lookup = raw(spark, "shop_order_lines", names), spark.createDataFrame([("Product-001",)], "anonymized_product_name string")
    assert outcome(quality.check_lookup_orphans(lines, lookup)) == [("1", "0", "FAIL")]
    assert outcome(quality.check_lookup_orphans(lines.limit(1), lookup)) == [("0", "0", "PASS")]
