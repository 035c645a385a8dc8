"""Manifests against trees built node by node."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storelens.llm import manifest
from tests.llm.rows import documents, odd_documents, with_clashing_columns


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _climbed(nodes, fanout):
    """The root of some nodes, and the siblings of each on its way up."""
    places, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for row, place in enumerate(places):
            run = runs[place // fanout]
            proofs[row] += "".join(run[: place % fanout] + run[place % fanout + 1 :])
        places = [place // fanout for place in places]
        nodes = [_sha("".join(run)) for run in runs]
    return nodes[0], proofs


def _expected(rows, fanout):
    """(leaf, subroot, root, siblings) of every row."""
    groups = defaultdict(list)
    for lang, doc_id, leaf in rows:
        groups[lang].append((doc_id is not None, doc_id, leaf))
    groups = {lang: [leaf for *_, leaf in sorted(groups[lang])] for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    trees = [_climbed(leaves, fanout) for leaves in groups.values()]
    root, above = _climbed([subroot for subroot, _ in trees], fanout)
    return sorted(
        (leaf, subroot, root, proof + rest)
        for leaves, (subroot, proofs), rest in zip(groups.values(), trees, above)
        for leaf, proof in zip(leaves, proofs)
    )


def _leaves(docs):
    return docs.withColumn("leaf", manifest.row_digest("doc_id", "source", "lang", "n_chars", "text"))


@pytest.mark.parametrize("fanout", [2, 3])
def test_every_row_has_the_roots_and_siblings_of_its_tree(spark, sf_tiny, monkeypatch, fanout):
    monkeypatch.setattr(manifest, "BLOCK", 9)
    docs = _leaves(spark.read.parquet(f"{sf_tiny}/documents.parquet").unionByName(odd_documents(spark)))
    found = manifest.manifest(docs, "lang", "doc_id", fanout=fanout)
    rows = found.select("leaf", "subroot", "root", manifest.siblings("proof"), manifest.folded("leaf", "proof")).collect()
    assert sorted(tuple(row[:4]) for row in rows) == _expected(docs.select("lang", "doc_id", "leaf").collect(), fanout)
    assert all(row["root"] == row[4] for row in rows)


def test_a_changed_row_leads_to_another_root(spark):
    docs = _leaves(documents(spark, [(k, f"text {k}") for k in range(7)]))
    found = manifest.manifest(docs, "lang", "doc_id").withColumn("other", F.sha2(F.concat("leaf", F.lit("x")), 256))
    assert found.where(manifest.folded("other", "proof") == F.col("root")).count() == 0
    assert found.where(manifest.folded("leaf", "proof") == F.col("root")).count() == 7


def test_leaves_tell_null_from_text_and_count_bytes(spark):
    row = spark.createDataFrame([(None, "-", "é", 12)], "a string, b string, c string, d int")
    assert row.select(manifest.row_digest("a", "b", "c", "d")).first()[0] == _sha("-1:-2:é2:12")


def test_odd_tables(spark):
    assert manifest.manifest(_leaves(odd_documents(spark).where("false")), "lang", "doc_id").count() == 0
    single = manifest.manifest(_leaves(documents(spark, [(1, None)])), "lang", "doc_id").first()
    assert single["leaf"] == single["subroot"] == single["root"] and single["proof"] == []
    clashing = with_clashing_columns(_leaves(odd_documents(spark))).withColumn("root", F.lit("clash"))
    found = manifest.manifest(clashing, "lang", "doc_id")
    assert found.count() == odd_documents(spark).count() and found.where("root = 'clash'").count() == 0
