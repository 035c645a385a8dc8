"""Poisson replication of documents to target weights."""

from math import exp, factorial

from pyspark.sql import functions as F

from storelens.llm.mixing import mix_sources, poisson_steps
from tests.llm.rows import documents, odd_documents, with_clashing_columns


def test_steps_are_the_poisson_distribution(spark):
    for rate in (0.3, 2.5, 9.0):
        steps = spark.range(1).select(poisson_steps(F.lit(rate))).first()[0]
        sums = [sum(exp(-rate) * rate**k / factorial(k) for k in range(n + 1)) for n in range(20)]
        assert all(abs(a - b) < 1e-9 for a, b in zip(steps, sums))
    assert spark.range(1).select(poisson_steps(F.lit(5000.0))).first()[0][-1] > 1 - 1e-6


def _share(docs, source):
    rows = {row["source"]: row["n"] for row in docs.groupBy("source").agg(F.sum(F.length("text") + 1).alias("n")).collect()}
    return rows.get(source, 0) / sum(rows.values())


def test_sources_reach_their_target_shares(spark):
    docs = documents(spark, [(k, "some text here", "big" if k % 10 else "small") for k in range(20_000)])
    mixed = mix_sources(docs, {"big": 1.0, "small": 1.0})
    assert abs(_share(mixed, "small") - 0.5) < 0.02
    assert abs(mixed.count() / 20_000 - 1) < 0.03
    assert sorted(mixed.select("doc_id", "copy").collect()) == sorted(mix_sources(docs.repartition(5), {"big": 1.0, "small": 1.0}).select("doc_id", "copy").collect())
    assert _share(mix_sources(docs, {"small": 1.0}), "small") == 1
    assert _share(docs, "small") < _share(mix_sources(docs), "small") < 0.5


def test_odd_documents(spark):
    docs = with_clashing_columns(odd_documents(spark))
    mixed = mix_sources(docs, epochs=3)
    assert set(mixed.columns) == set(docs.columns)
    assert mix_sources(docs.where("false")).count() == 0
    assert mix_sources(docs, {}).count() == 0
