"""The streaming daily revenue equals the batch model, across restarts and replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from storelens.operators import orders, staging
from storelens.sources.raw import table_path
from storelens.streaming import daily_revenue as sdr
from tests.compare import assert_same_rows


def _landing_files(src_dir: str, landing: str, parts: int) -> list[str]:
    """Cut the core orders into ``parts`` files, kept aside so a test can drop them in one by one."""
    table = pq.read_table(table_path(src_dir, "shop_orders_core"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"_pending_orders_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _release(path: str) -> None:
    os.rename(path, path.replace("_pending_", ""))


def _expected(spark, src_dir):
    return orders.daily_revenue(staging.stage_orders(spark.read.parquet(table_path(src_dir, "shop_orders_core"))))


def test_stream_with_restart_equals_batch(spark, sf_tiny, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    state = os.path.join(scratch_dir, "state")
    pending = _landing_files(sf_tiny, landing, 3)
    for p in pending[:2]:
        _release(p)
    q = sdr.start_daily_revenue_stream(spark, landing, state, max_files_per_trigger=1)
    q.awaitTermination()
    partial = sdr.daily_revenue_table(spark, state).count()
    _release(pending[2])
    q = sdr.start_daily_revenue_stream(spark, landing, state, max_files_per_trigger=1)
    q.awaitTermination()
    got = sdr.daily_revenue_table(spark, state)
    assert partial <= got.count()
    assert got.columns == list(sdr.RESULT_COLUMNS)
    assert_same_rows(got.collect(), _expected(spark, sf_tiny).collect(), "stream after restart")


def test_replayed_batch_is_not_counted_twice(spark, sf_tiny, scratch_dir):
    sink = sdr.DailyRevenueSink(os.path.join(scratch_dir, "state"))
    batch = spark.read.parquet(table_path(sf_tiny, "shop_orders_core"))
    sink(batch, 0)
    sink(batch, 0)
    assert_same_rows(sink.result(spark).collect(), _expected(spark, sf_tiny).collect(), "replayed batch")


def test_registered_job_reads_the_table_as_a_stream(spark, sf_tiny, scratch_dir):
    got = sdr.stream_daily_revenue(spark, sf_tiny, state_dir=os.path.join(scratch_dir, "state"))
    assert_same_rows(got.collect(), _expected(spark, sf_tiny).collect(), "registered job")


def test_a_table_of_part_files_is_streamed_whole(spark, sf_tiny, scratch_dir, monkeypatch):
    source = os.path.join(scratch_dir, "tables")
    spark.read.parquet(table_path(sf_tiny, "shop_orders_core")).repartition(3).write.parquet(table_path(source, "shop_orders_core"))
    got = sdr.stream_daily_revenue(spark, source)
    assert_same_rows(got.collect(), _expected(spark, sf_tiny).collect(), "part files")
    monkeypatch.chdir(scratch_dir)
    again = sdr.stream_daily_revenue(spark, source)
    assert_same_rows(again.collect(), _expected(spark, sf_tiny).collect(), "restart from another folder")
