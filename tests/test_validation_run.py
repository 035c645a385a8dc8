"""The validation run keeps its detail rows, survives a check that cannot run, and can signal failure."""

from __future__ import annotations

import os

import pytest

from storelens.plans import checks


def test_a_check_that_cannot_run_fails_only_its_group(spark, sf_tiny):
    def broken(spark_, source_dir):
        raise FileNotFoundError("made-up missing table")

    suite = (*[(g, c) for g, c in checks.SUITE if g != "3.6"], ("3.6", broken))
    run = checks.run_validation(spark, sf_tiny, suite=suite)
    verdicts = {r.group_id: (r.failed_checks, r.status) for r in run.summary.collect()}
    assert verdicts["3.6"] == (1, "FAIL")
    assert "broken" in run.errors
    assert len(verdicts) == 9
