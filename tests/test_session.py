"""Recommended session settings scale with the cluster and can be applied at run time."""

from __future__ import annotations

from storelens.session import apply_conf, recommended_conf


def test_settings_scale_with_cores():
    small, large = recommended_conf(8), recommended_conf(4000)
    assert small["spark.sql.adaptive.enabled"] == "true"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(large["spark.sql.shuffle.partitions"]) == 16000 > int(small["spark.sql.shuffle.partitions"])


def test_runtime_settings_apply(spark):
    conf = {k: v for k, v in recommended_conf(8).items() if k.startswith("spark.sql.adaptive.skewJoin")}
    saved = {k: spark.conf.get(k) for k in conf}
    try:
        apply_conf(spark, conf)
        assert all(spark.conf.get(k) == v for k, v in conf.items())
    finally:
        apply_conf(spark, saved)
