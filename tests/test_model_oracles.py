"""Each model query equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from storelens.plans import jobs
from tests.compare import SQL_DIR, assert_same_rows, oracle_rows, read_sql

MODEL_QUERIES = sorted(
    f[:-4] for f in os.listdir(SQL_DIR)
    if f.endswith(".sql") and hasattr(jobs, f[:-4])
)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_matches_reference_sql(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    cols, expected = oracle_rows(sf_small, read_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, name)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    _, expected = oracle_rows(odd_dir, read_sql(name))
    assert_same_rows(df.collect(), expected, name)
