"""Whole runs: build every model, and the nightly load-validate-build-test refresh.

The build publishes staging and intermediate models as temporary views and
writes marts as versioned tables in dependency order. A mart that reads
another mart (segments read the customer dimension, growth reads the channel
overview) reads the stored table, so its plan starts from Parquet rather than
from the raw tables. The nightly refresh records each finished step in its run
folder; a rerun with the same run id skips finished steps and resumes.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.plans.models import MODEL_LAYERS, Models
from storelens.sources import storage
from storelens.sources.raw import RawTables

log = logging.getLogger(__name__)

BUILD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _root(spark: SparkSession, target: str | None, name: str) -> str:
    return target if target is not None else os.path.join(storage.shared_dir(spark), "storelens", name)


def publish(
    models: Models, name: str, kind: str, root: str, count: bool = False
) -> tuple[DataFrame, str | None, int | None]:
    """Expose a model: a temporary view for ``view``, a stored versioned table for ``table``.

    A stored mart is read back and served to every model built after it, so
    downstream plans start from its files rather than recomputing it. Returns
    the published frame, and for tables the stored version and (if asked)
    its row count.
    """
    df = models.model(name)
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df, None, None
    version, rows = storage.write_table(df, os.path.join(root, name), count=count)
    stored = storage.read_version(df.sparkSession, version)
    models.publish(name, stored)
    stored.createOrReplaceTempView(name)
    return stored, version, rows


#: Marts that read other marts; they are written after the marts they read.
MART_INPUTS: dict[str, tuple[str, ...]] = {
    "rfm_segments": ("customer_dimension",),
    "monthly_growth": ("channel_overview",),
}


def build_models(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    raw: RawTables | None = None,
    report: list | None = None,
    parallel_marts: int = 4,
) -> Models:
    """Publish every model in dependency order; return the models serving stored marts.

    Views are registered first (they are lazy). Marts are written in waves:
    marts that read no other mart first, then those that read stored marts.
    Within a wave up to ``parallel_marts`` writes run at once from separate
    threads, so a mart with a long tail does not leave the cluster idle.
    """
    root = _root(spark, target, "marts")
    models = Models(spark, source_dir, raw=raw)
    published: dict[str, tuple[str | None, int | None]] = {}
    for name, kind in MODEL_LAYERS:
        if kind == "view":
            publish(models, name, kind, root)
            published[name] = (None, None)
    marts = [name for name, kind in MODEL_LAYERS if kind == "table"]
    waves = [[m for m in marts if m not in MART_INPUTS], [m for m in marts if m in MART_INPUTS]]

    def write(name: str):
        _, location, rows = publish(models, name, "table", root, count=report is not None)
        return name, (location, rows)

    for wave in waves:
        # Build the plans on this thread; only the writes run concurrently.
        for name in wave:
            models.model(name)
        with ThreadPoolExecutor(max_workers=max(1, parallel_marts)) as pool:
            published.update(dict(pool.map(write, wave)))
    if report is not None:
        for name, kind in MODEL_LAYERS:
            location, rows = published[name]
            report.append(Row(model=name, kind=kind, location=location, rows=rows))
    return models


def stored_models(spark: SparkSession, source_dir: str, marts_root: str, raw: RawTables | None = None) -> Models:
    """Models whose marts are served from the tables stored by an earlier build."""
    models = Models(spark, source_dir, raw=raw)
    for name, kind in MODEL_LAYERS:
        if kind == "table":
            models.publish(name, storage.read_table(spark, os.path.join(marts_root, name)))
    return models


def build_marts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Whole build: ten staging views, six intermediate views, sixteen mart tables.

    Returns one row per model: kind, stored location and row count of marts.
    """
    report: list = []
    build_models(spark, source_dir, target, report=report)
    return spark.createDataFrame(report, BUILD_SCHEMA)


STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
])

STEPS = ("load", "validate", "build", "test")
#: Recorded like a step when a run is stopped by a failed validation.
GIVEN_UP = "given_up"


def _step_marker(run_dir: str, step: str) -> str:
    return os.path.join(run_dir, "steps", step)


def _open_run(spark: SparkSession, root: str, source_dir: str) -> str:
    """Id of the last started run if it can go on, else of a new run, which is noted.

    A run goes on if it broke off, was not given up by a failed validation, and its exports are unchanged.
    """
    started = os.path.join(root, "started")
    exports = storage.files_digest(spark, source_dir)
    if storage.table_exists(spark, started):
        last = storage.read_table(spark, started).first().asDict()
        run_dir = os.path.join(root, "runs", last["run_id"])
        ended = [_step_marker(run_dir, step) for step in (STEPS[-1], GIVEN_UP)]
        if last.get("exports") == exports and not any(storage.table_exists(spark, marker) for marker in ended):
            return last["run_id"]
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d}-{uuid.uuid4().hex[:8]}"
    storage.replace_table(spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(exports).alias("exports")), started)
    return run_id


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_id: str | None = None,
    fail_on_validation: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Load all exports, validate them, rebuild every model and run the declared tests.

    Each finished step writes a small record under ``<target>/runs/<run_id>``, and a
    run with the same ``run_id`` skips the recorded steps. Without a ``run_id``, the last
    run is resumed if it stopped part-way and the exports are the same; otherwise a new one
    starts. Validation failures are reported and, with ``fail_on_validation``, end the run before
    the build; the next run then loads the exports anew. ``fmt`` is the exports' format.
    """
    from storelens.plans.checks import run_validation
    from storelens.plans.loads import load_product_lookup, load_raw_tables
    from storelens.plans.model_tests import all_declared_tests

    root = target if target is not None else storage.scoped_dir(spark, "nightly", source_dir)
    if run_id is None:
        run_id = _open_run(spark, root, source_dir)
    run_dir = os.path.join(root, "runs", run_id)
    raw_dir = os.path.join(root, "raw")
    raw = RawTables(spark, raw_dir, layout="versioned")
    results = []

    def done(step: str) -> bool:
        return storage.table_exists(spark, _step_marker(run_dir, step))

    def record(step: str, status: str, detail: str) -> None:
        row = spark.createDataFrame([Row(step=step, status=status, detail=detail)], STEP_SCHEMA)
        storage.replace_table(row.coalesce(1), _step_marker(run_dir, step))

    for step in STEPS:
        if done(step):
            prior = storage.read_table(spark, _step_marker(run_dir, step)).first()
            results.append(Row(step=step, status=prior.status, detail=f"resumed: {prior.detail}"))
            continue
        if step == "load":
            audit = load_raw_tables(spark, source_dir, target=raw_dir, fmt=fmt).collect()
            storage.replace_table(load_product_lookup(spark, source_dir, fmt), os.path.join(raw_dir, "product_map"))
            errors = [r.table_name for r in audit if r.status == "ERROR"]
            status, detail = ("FAIL" if errors else "PASS"), f"errors: {errors}"
            if errors:
                results.append(Row(step=step, status=status, detail=detail))
                break
        elif step == "validate":
            run = run_validation(spark, raw, details_dir=run_dir)
            verdict = {r.group_id: r.status for r in run.summary.collect()}
            status = verdict.get("all", "FAIL")
            detail = ", ".join(f"{g}={s}" for g, s in sorted(verdict.items()))
            if status == "FAIL" and fail_on_validation:
                record(GIVEN_UP, status, detail)
                results.append(Row(step=step, status=status, detail=detail))
                break
        elif step == "build":
            report: list = []
            build_models(spark, source_dir, os.path.join(root, "marts"), raw=raw, report=report)
            status, detail = "PASS", f"{len(report)} models"
        else:
            models = stored_models(spark, source_dir, os.path.join(root, "marts"), raw=raw)
            failed = (
                all_declared_tests(models)
                .where(F.col("status") == "FAIL")
                .select("table_name", "column_name", "test_name")
                .collect()
            )
            status = "FAIL" if failed else "PASS"
            detail = f"{len(failed)} failing tests"
        record(step, status, detail)
        results.append(Row(step=step, status=status, detail=detail))
    return spark.createDataFrame(results, STEP_SCHEMA)
