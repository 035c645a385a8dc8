"""Physical plans: no Python evaluation, pruned scans, pushed filters, one unpartitioned window."""

from __future__ import annotations

import re

import pytest

from storelens.operators.quality import union_all
from storelens.plans import checks, jobs


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", [
    "order_facts", "channel_overview", "monthly_growth", "cohort_retention", "rfm_segments",
    "daily_ad_performance", "orders_with_basket", "approx_monthly_customers",
])
def test_no_python_in_model_plans(spark, sf_tiny, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_daily_revenue_reads_only_four_columns(spark, sf_tiny, capsys):
    plan = _plan(jobs.daily_revenue(spark, sf_tiny), capsys)
    assert "ReadSchema: struct<order_id:string,timestamp:timestamp,revenue:double,quantity:bigint>" in plan


def test_guest_filter_reaches_the_scan(spark, sf_tiny, capsys):
    plan = _plan(jobs.cohort_retention(spark, sf_tiny), capsys)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_only_growth_window_is_unpartitioned(spark, sf_tiny, capsys):
    assert "SinglePartition" in _plan(jobs.monthly_growth(spark, sf_tiny), capsys)
    for name in ("cohort_retention", "order_facts", "channel_overview"):
        assert "Exchange SinglePartition" not in _plan(getattr(jobs, name)(spark, sf_tiny), capsys)


def _final_plan(df, capsys) -> str:
    """The executed plan of the top-level adaptive query, after running it."""
    df.collect()
    text = _plan(df, capsys)
    lines = text.splitlines()
    start = next(i for i, line in enumerate(lines) if line.startswith("+- == Final Plan =="))
    end = next(i for i, line in enumerate(lines) if line.startswith("+- == Initial Plan =="))
    return "\n".join(lines[start:end])


def test_figures_of_one_table_share_one_scan(spark, sf_tiny, capsys):
    final = _final_plan(checks.check_key_nulls(spark, sf_tiny), capsys)
    assert "ReusedSubquery" in final
    assert len(set(re.findall(r"subquery#(\d+)", final))) == 11


def test_validation_suite_scans_each_table_once(spark, sf_tiny, capsys):
    row_level = [checks.check_row_counts, checks.check_key_nulls, checks.check_date_ranges,
                 checks.scan_forbidden_terms, checks.check_raw_emails, checks.check_state_sentinel]
    suite = union_all([check(spark, sf_tiny) for check in row_level])
    final = _final_plan(suite, capsys)
    # 6 checks over 11 tables give dozens of figures; one merged subquery (one scan) per table remains.
    assert len(set(re.findall(r"subquery#(\d+)", final))) == 11
