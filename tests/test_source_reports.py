"""Column profiles and the comparison of ad spend sources, on hand-worked rows and against plain figures."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from storelens.operators import attribution, profiling
from storelens.plans import checks
from tests.frames import d, raw, ts


def test_profile_of_each_kind_of_column(spark):
    table = spark.createDataFrame(
        [
            ("a", 0.0, 5, ts("2020-01-02 03:04:05"), d("2020-01-01"), True, None),
            ("A", -0.0, 5, None, d("2019-01-01"), True, None),
            ("  ", 3.0, None, None, None, False, None),
            ("", None, -2, None, None, None, None),
            ("a", float(2**60), 2**60 + 1, None, None, None, None),
        ],
        "t string, x double, n long, at timestamp, day date, flag boolean, none string",
    )
    rows = profiling.profile_tables({"some": table, "empty": table.where("false").select("t", "x")}).collect()
    found = {(row.table_name, row.column_name): tuple(row)[2:] for row in rows}
    nothing = (None,) * 2
    assert found == {
        ("some", "t"): (5, 0, 4, 2, None, None, None, None, *nothing),
        ("some", "x"): (5, 1, 3, None, 2, 0.0, 2.0**60, (2.0**60 + 3) / 4, *nothing),
        ("some", "n"): (5, 1, 3, None, 0, -2.0, 2.0**60, (2.0**60 + 9) / 4, *nothing),
        ("some", "at"): (5, 4, 1, None, None, None, None, None, ts("2020-01-02 03:04:05"), ts("2020-01-02 03:04:05")),
        ("some", "day"): (5, 3, 2, None, None, None, None, None, dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1)),
        ("some", "flag"): (5, 2, 2, None, None, None, None, None, *nothing),
        ("some", "none"): (5, 5, 0, 0, None, None, None, None, *nothing),
        ("empty", "t"): (0, 0, 0, 0, None, None, None, None, *nothing),
        ("empty", "x"): (0, 0, 0, None, 0, None, None, None, *nothing),
    }


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_profiles_equal_plain_aggregates(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = {(row.table_name, row.column_name): row for row in checks.profile_raw_tables(spark, tables).collect()}
    assert len({table for table, _ in found}) == 12
    for (table, column), row in found.items():
        path = f"{tables}/{table}.parquet"
        counts = duckdb.sql(f"""select count(*), count(*) - count("{column}"), count(distinct "{column}") from '{path}'""").fetchall()[0]
        assert (row.row_count, row.null_count, row.distinct_count) == counts, (table, column)
        if row.mean_number is not None:
            low, high, mean = duckdb.sql(f"""select min("{column}"), max("{column}"), avg("{column}") from '{path}'""").fetchall()[0]
            assert (row.min_number, row.max_number) == (low, high) and row.mean_number == pytest.approx(mean, rel=1e-9, abs=1e-9)


def test_spend_of_feed_and_reports(spark):
    day, later = d("2020-01-05"), d("2020-02-01")
    tables = {
        "ad_spend_daily": [("facebook", day, 10.0), ("facebook", day, 10.0), ("Facebook", day, 1.0), ("google_ads", None, 3.0), ("bing", day, 9.0)],
        "social_adset_monthly": [(day, 16.0), (later, None)],
        "social_campaign_daily": [(day, 4.0)],
        "social_account_daily": [(day, 5.0)],
        "search_keyword_monthly": [(later, 1.0), (None, 0.0)],
        "shopping_product_monthly": [(later, 2.0)],
    }
    columns = {"ad_spend_daily": ("platform", "date", "spend")}
    for reports in attribution.PLATFORM_REPORTS.values():
        columns |= {table: report[:2] for table, report in reports.items()}
    frames = {name: raw(spark, name, [dict(zip(columns[name], row)) for row in rows]) for name, rows in tables.items()}
    rows = attribution.ad_spend_reconciliation(frames).orderBy("platform", F.col("report_month").asc_nulls_first()).collect()
    assert [tuple(row) for row in rows] == [
        ("facebook", d("2020-01-01"), 20.0, 16.0, 9.0, 4.0, 0.25),
        ("facebook", later, None, None, None, None, None),
        ("google_ads", None, 3.0, 0.0, None, 3.0, None),
        ("google_ads", later, None, 3.0, None, None, None),
    ]
