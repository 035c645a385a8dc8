"""Quality scores on held-out texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from storelens.llm import quality as scores
from storelens.llm.quality import learn_quality, quality
from storelens.llm.tables import held_out
from tests.llm.rows import documents, odd_documents, with_clashing_columns


def _texts(spark, rows):
    rng = random.Random(5)
    words = [f"w{''.join(rng.choices('abcdefgh', k=5))}" for _ in range(2000)]
    docs, labels = [], []
    for k in range(rows):
        text = rng.choices(words, k=60)
        kind = k % 6
        if kind == 0:
            text = [w + "$$$" for w in text]
        elif kind == 1:
            text = text[:3] * 20
        docs.append((k, " ".join(text)))
        labels.append((k, int(kind > 1), 0))
    return documents(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_unseen_junk_is_told_from_prose(spark):
    docs, labels = _texts(spark, 1500)
    weights = learn_quality(docs, labels)
    scored = docs.where(held_out()).select("doc_id", quality("text", weights).alias("score"))
    right = [(row["score"] >= 0.5) == (row["doc_id"] % 6 > 1) for row in scored.collect()]
    assert len(right) > 200 and np.mean(right) > 0.95


def test_training_and_scores_equal_a_plain_dense_version(spark):
    """The update of every weight is computed for every text, with no sparse step."""
    docs, labels = _texts(spark, 60)
    rows = docs.join(labels, "doc_id").orderBy("doc_id").select("text", "quality").collect()
    texts = pa.array([row["text"] for row in rows], pa.large_string())
    counts = np.zeros((len(rows), scores.BUCKETS), np.float32)
    row = 0
    for grams, ends in scores.text_buckets(texts):
        for a, b in zip(ends[:-1], ends[1:]):
            np.add.at(counts[row], grams[a:b], 1 / np.sqrt(b - a))
            row += 1
    z, n, w = (np.zeros(scores.BUCKETS) for _ in range(3))
    for x, y in [(x.astype(float), row["quality"]) for x, row in zip(counts, rows)] * scores.PASSES:
        w = np.where(np.abs(z) <= scores.L1, 0, (np.sign(z) * scores.L1 - z) / ((scores.BETA + np.sqrt(n)) / scores.ALPHA + scores.L2))
        slope = (1 / (1 + np.exp(-(w @ x))) - y) * x
        z += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / scores.ALPHA * w
        n += slope**2
    w = np.where(np.abs(z) <= scores.L1, 0, (np.sign(z) * scores.L1 - z) / ((scores.BETA + np.sqrt(n)) / scores.ALPHA + scores.L2))
    learned = scores.train(texts, np.array([row["quality"] for row in rows]))
    assert np.allclose(learned, w, atol=1e-4) and np.count_nonzero(w) > 50
    found = [row[0] for row in docs.orderBy("doc_id").select(quality("text", learned)).collect()]
    assert np.allclose(found, 1 / (1 + np.exp(-(counts @ w))), atol=1e-3)


def test_odd_documents_get_a_score(spark):
    docs, labels = _texts(spark, 120)
    odd = with_clashing_columns(odd_documents(spark))
    scores = [row[0] for row in odd.select(quality("text", learn_quality(docs, labels))).collect()]
    assert len(scores) == odd.count() and all(0 <= score <= 1 for score in scores)


def test_without_labels_every_score_is_a_half(spark):
    docs, labels = _texts(spark, 20)
    weights = learn_quality(docs, labels.where("false"))
    assert {row[0] for row in docs.select(quality("text", weights)).collect()} == {0.5}
    assert docs.where("false").select(quality("text", weights)).count() == 0
