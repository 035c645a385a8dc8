"""The whole build and the resumable nightly run."""

from __future__ import annotations

import os
import shutil
from types import SimpleNamespace

import pytest

from storelens.plans import model_tests, pipelines
from storelens.sources.raw import RawTables


def test_build_marts_publishes_views_and_tables(spark, sf_tiny, scratch_dir):
    report = {r.model: r for r in pipelines.build_marts(spark, sf_tiny, scratch_dir).collect()}
    assert len(report) == 32
    assert sum(r.kind == "table" for r in report.values()) == 16
    assert report["channel_overview"].rows == spark.table("channel_overview").count()
    assert spark.table("stage_orders").count() == 451


def test_declared_tests_are_all_run(spark, sf_tiny, scratch_dir):
    results = model_tests.run_model_tests(spark, sf_tiny, scratch_dir).collect()
    assert len(results) == 94
    kinds = {}
    for r in results:
        kinds[r.test_name] = kinds.get(r.test_name, 0) + 1
    assert kinds == {"not_null": 64, "unique": 24, "accepted_values": 4, "relationships": 2}


def test_nightly_run_resumes_after_a_stop(spark, sf_tiny, scratch_dir, monkeypatch):
    def stopped(*args, **kwargs):
        raise RuntimeError("made-up stop during the build")

    monkeypatch.setattr(pipelines, "build_models", stopped)
    with pytest.raises(RuntimeError):
        pipelines.nightly_refresh(spark, sf_tiny, scratch_dir, run_id="r1")
    monkeypatch.undo()
    steps = {r.step: r for r in pipelines.nightly_refresh(spark, sf_tiny, scratch_dir, run_id="r1").collect()}
    assert list(steps) == ["load", "validate", "build", "test"]
    assert steps["load"].detail.startswith("resumed") and steps["validate"].detail.startswith("resumed")
    assert steps["build"].status == "PASS" and not steps["build"].detail.startswith("resumed")
    again = pipelines.nightly_refresh(spark, sf_tiny, scratch_dir, run_id="r1").collect()
    assert all(r.detail.startswith("resumed") for r in again)


def test_a_corrected_export_is_loaded_and_built_after_a_failed_validation(spark, sf_tiny, scratch_dir, monkeypatch):
    """The exports and their verdicts are made up for the test: the first one is rejected, its correction is not."""
    from storelens.plans import checks

    exports = os.path.join(scratch_dir, "exports")
    shutil.copytree(sf_tiny, exports, copy_function=shutil.copyfile)
    os.chmod(exports, 0o755)  # the copy of a read-only folder is read-only

    def verdict(status):
        summary = spark.createDataFrame([("all", status)], "group_id string, status string")
        return lambda *args, **kwargs: SimpleNamespace(summary=summary)

    monkeypatch.setattr(checks, "run_validation", verdict("FAIL"))
    target = os.path.join(scratch_dir, "nightly")
    steps = pipelines.nightly_refresh(spark, exports, target, fail_on_validation=True).collect()
    assert [r.step for r in steps] == ["load", "validate"]
    core = os.path.join(exports, "shop_orders_core.parquet")
    corrected = spark.read.parquet(core).limit(10).toPandas()
    spark.createDataFrame(corrected, spark.read.parquet(core).schema).coalesce(1).write.parquet(core + ".new")
    os.remove(core)
    os.rename(core + ".new", core)
    monkeypatch.setattr(checks, "run_validation", verdict("PASS"))
    steps = pipelines.nightly_refresh(spark, exports, target, fail_on_validation=True).collect()
    assert [(r.step, r.detail.startswith("resumed")) for r in steps] == [(s, False) for s in pipelines.STEPS]
    assert RawTables(spark, os.path.join(target, "raw"), layout="versioned").shop_orders_core.count() == 10


def test_a_second_run_loads_changed_exports_and_failed_validation_is_repeated(spark, sf_tiny, odd_dir, scratch_dir, monkeypatch):
    def steps(source):
        run = pipelines.nightly_refresh(spark, source, scratch_dir, fail_on_validation=True).collect()
        return [(r.step, r.detail.startswith("resumed")) for r in run]

    assert steps(sf_tiny) == [("load", False), ("validate", False)]
    assert steps(sf_tiny) == [("load", False), ("validate", False)]
    monkeypatch.setattr(pipelines, "STEPS", ("load",))
    assert steps(odd_dir) == [("load", False)]
    assert steps(sf_tiny) == [("load", False)]
    core = RawTables(spark, os.path.join(scratch_dir, "raw"), layout="versioned").shop_orders_core
    assert core.count() == spark.read.parquet(os.path.join(sf_tiny, "shop_orders_core.parquet")).count()
