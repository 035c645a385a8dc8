"""Each raw-data check equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from storelens.plans import checks
from tests.compare import assert_same_rows, oracle_rows, read_sql

CHECKS = [
    "check_row_counts", "check_date_ranges", "check_key_nulls", "scan_forbidden_terms",
    "check_lookup_size", "check_mapping_coverage", "check_category_domain", "check_lookup_orphans",
    "check_masked_values", "check_bundle_flag_agreement", "check_bundle_implication",
    "check_item_id_format", "check_exclusions", "check_raw_emails", "check_state_sentinel",
    "check_core_subset_size", "check_orphan_order_keys", "check_expected_platforms",
]


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_check_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    df = getattr(checks, name)(spark, path)
    cols, expected = oracle_rows(path, read_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, name)
