"""Each raw-data check seen to pass on clean rows and to fail on rows with known faults.

All rows are made up for the test; the email address and the brand term are invented.
"""

from __future__ import annotations

from storelens.operators import quality as q
from tests.frames import d, raw, ts


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_date_range_pass_fail_and_empty(spark):
    spend = raw(spark, "ad_spend_daily", [dict(date=d("2019-01-01")), dict(date=d("2020-12-31"))])
    late = raw(spark, "ad_spend_daily", [dict(date=d("2021-01-01"))])
    empty = raw(spark, "ad_spend_daily", [])
    ranges = {"ad_spend_daily": ("date", "2019-01-01", "2020-12-31")}
    assert _rows(q.check_date_ranges({"ad_spend_daily": spend}, ranges))[0][3:] == (
        "2019-01-01..2020-12-31", "2019-01-01..2020-12-31", "PASS")
    assert _rows(q.check_date_ranges({"ad_spend_daily": late}, ranges))[0][5] == "FAIL"
    assert _rows(q.check_date_ranges({"ad_spend_daily": empty}, ranges))[0][3:] == (
        None, "2019-01-01..2020-12-31", "FAIL")


def test_date_range_of_timestamps_uses_utc_dates(spark):
    o = raw(spark, "shop_orders", [dict(timestamp=ts("2018-12-31 23:00:00"))])
    row = _rows(q.check_date_ranges({"shop_orders": o}, {"shop_orders": ("timestamp", "2019-01-01", "2020-12-31")}))[0]
    assert row[3] == "2018-12-31..2018-12-31" and row[5] == "FAIL"


def test_forbidden_terms_across_adjacent_columns_only(spark):
    table = raw(spark, "ad_spend_daily", [dict(platform="Acme")])
    assert _rows(q.scan_forbidden_terms({"ad_spend_daily": table}, ["acme"]))[0][3] == "1"
    campaigns = raw(spark, "social_campaign_daily", [
        dict(campaign_name="big acme", ad_set_budget_type="co sale"),
        dict(campaign_name="big acme", ad_set_budget_type=None, campaign_delivery="co"),
    ])
    rows = dict((r[1], r[3]) for r in _rows(q.scan_forbidden_terms({"social_campaign_daily": campaigns}, ["acme co"])))
    assert rows == {"social_campaign_daily": "1", "all": "1"}


def test_bundle_agreement_counts_pairs(spark):
    lines = raw(spark, "shop_order_lines", [dict(normalized_product_name="Product-001", is_bundle=True)])
    lookup = raw(spark, "product_map", [
        dict(anonymized_product_name="Product-001", is_bundle=False),
        dict(anonymized_product_name="Product-001", is_bundle=False),
        dict(anonymized_product_name="Product-001", is_bundle=None),
    ])
    assert _rows(q.check_bundle_flag_agreement(lines, lookup))[0][3:] == ("2", "0", "FAIL")
    assert _rows(q.check_bundle_flag_agreement(lines.limit(0), lookup))[0][3:] == ("0", "0", "PASS")


def test_orphans_count_distinct_ids(spark):
    lines = raw(spark, "shop_order_lines", [dict(order_id="9")] * 3 + [dict(order_id="1"), dict(order_id=None)])
    all_orders = raw(spark, "shop_orders", [dict(order_id="1")])
    assert _rows(q.check_orphan_order_keys(lines, all_orders))[0][3] == "1"


def test_expected_platforms_extra_warns_missing_fails(spark):
    extra = raw(spark, "ad_spend_daily", [dict(platform=p) for p in ("bing", "facebook", "google_ads", "pinterest", "tiktok")])
    got = {(r[2], r[3]): r[5] for r in q.check_expected_platforms(spark, extra).collect()}
    assert got == {("tiktok", "extra"): "WARN", ("*", "0"): "PASS"}
    summary = {r.group_id: r.status for r in q.quality_summary(spark, q.check_expected_platforms(spark, extra)).collect()}
    assert summary["all"] == "PASS"
    missing = raw(spark, "ad_spend_daily", [dict(platform="bing"), dict(platform=None)])
    got = {(r[2], r[3]): r[5] for r in q.check_expected_platforms(spark, missing).collect()}
    assert got[("facebook", "missing")] == "FAIL" and got[(None, "extra")] == "WARN" and got[("*", "3")] == "FAIL"


def test_masked_values_and_item_ids(spark):
    lines = raw(spark, "shop_order_lines", [
        dict(sku="SKU-007", product="Product-007", normalized_sku="SKU-7\n", normalized_product_name="PRODUCT_ID-1"),
        dict(sku="sku-007", product="Lumi Serum", normalized_sku=None, normalized_product_name="UNMAPPED-ITEM-0042"),
    ])
    got = {r[2]: r[3] for r in q.check_masked_values(lines).collect()}
    assert got == {"sku": "1", "product": "1", "normalized_sku": "1", "normalized_product_name": "0"}
    shopping = raw(spark, "shopping_product_monthly", [dict(item_id="VARIANT_ID-3"), dict(item_id="Product-3"),
                                                       dict(item_id=None)])
    assert _rows(q.check_item_id_format(shopping))[0][3] == "1"


def test_simple_counts(spark):
    o = raw(spark, "shop_orders", [
        dict(customer_email="someone@example.test", state="qqx", order_source="draft_order", order_id="1"),
        dict(customer_email="ab12", state="QQX ", order_source="web", order_id="2"),
    ])
    assert _rows(q.check_raw_emails({"shop_orders": o}))[0][3] == "1"
    assert _rows(q.check_state_sentinel({"shop_orders": o}))[0][3] == "1"
    excl = {r[2]: r[3] for r in q.check_exclusions({"shop_orders": o}, excluded_ids=["2"]).collect()}
    assert excl == {"order_source": "1", "order_id": "1"}
    lines = raw(spark, "shop_order_lines", [dict(product_family="bundle", is_bundle=None),
                                            dict(product_family="bundle", is_bundle=True),
                                            dict(product_mapping_status="mapped"),
                                            dict(product_mapping_status="review_required")])
    assert _rows(q.check_bundle_implication(lines))[0][3] == "1"
    cov = {r[2]: (r[3], r[4], r[5]) for r in q.check_mapping_coverage(lines).collect()}
    assert cov == {"mapped": ("1", "4", "FAIL"), "unmapped": ("0", "0", "PASS"), "review_required": ("1", "0", "FAIL")}


def test_category_domain_null_is_a_value(spark):
    lines = raw(spark, "shop_order_lines", [dict(product_family="a"), dict(product_family=None)])
    lookup = raw(spark, "product_map", [dict(product_family="a"), dict(product_family="b")])
    got = {(r[2], r[3]): r[5] for r in q.check_category_domain(lines, lookup).collect()}
    assert got == {(None, "lines_only"): "FAIL", ("b", "lookup_only"): "INFO", ("*", "1"): "FAIL"}


def test_summary_counts_checks_that_could_not_run(spark):
    ok = raw(spark, "product_map", [dict(anonymized_product_code="P")])
    results = q.check_lookup_size(ok, rows=1, products=1)
    summary = {r.group_id: (r.failed_checks, r.status)
               for r in q.quality_summary(spark, results, {"3.2": 1}).collect()}
    assert summary["3.5"] == (0, "PASS") and summary["3.2"] == (1, "FAIL") and summary["all"] == (1, "FAIL")
    assert len(summary) == 9


def test_forbidden_terms_without_text_columns(spark):
    numbers = spark.createDataFrame([(1, 2.0)], "a long, b double")
    assert _rows(q.scan_forbidden_terms({"numbers": numbers})) == [("forbidden_terms", "all", "rows", "0", "0", "PASS")]
