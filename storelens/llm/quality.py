"""Document quality from hashed word n-grams and logistic regression.

The model is trained with the follow-the-regularised-leader update, which keeps the weights
of rare and useless n-grams at exactly zero. A text is scored by the dot product of its
n-gram counts with the weights, for whole Arrow batches at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.hashing import Alphabet, shingle_hashes, text_blocks, token_hashes
from storelens.llm.tables import labelled_sample, written

#: Labelled documents learned from, and how often they are gone through.
SAMPLE_ROWS, PASSES = 20_000, 2
#: Weights; n-grams of one and two tokens share them by hash.
BUCKETS = 1 << 18
#: The bucket of pairs that repeat an earlier passage; bucket 0 is the constant's.
REPEATED = 1
#: Step size, its offset, and the penalties on the absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.1, 1.0, 0.05, 1.0


def text_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as (n-gram buckets in order, boundaries of the texts).

    Each text starts with a bucket for its constant. Letters and symbols form separate
    tokens, so marks stuck to words are seen for what they are. Where a run of three
    tokens was met before in the text, its pair counts as a repetition, whatever its words.
    """
    alphabet = Alphabet(symbols=True, lower=False)
    for _, data, bounds in text_blocks(column):
        tokens, before = token_hashes(data, bounds, alphabet)
        pairs = (shingle_hashes(tokens, 2) % np.uint64(BUCKETS - 2)).astype(np.int64) + 2
        triples = shingle_hashes(tokens, 3)
        for a, b in zip(before[:-1], before[1:]):
            again = np.ones(max(0, b - a - 2), bool)
            again[np.unique(triples[a : a + len(again)], return_index=True)[1]] = False
            pairs[a : a + len(again)][again] = REPEATED
        sizes = np.diff(before)
        ends = np.concatenate([[0], np.cumsum(1 + sizes + np.maximum(sizes - 1, 0))])
        grams = np.zeros(ends[-1], np.int64)
        # Texts' tokens, then their pairs, behind each text's constant.
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(tokens)) - before[row]
        grams[ends[row] + 1 + place] = (tokens % np.uint64(BUCKETS - 2)).astype(np.int64) + 2
        inner = place < sizes[row] - 1
        grams[ends[row[inner]] + 1 + sizes[row[inner]] + place[inner]] = pairs[np.flatnonzero(inner)]
        yield grams, ends


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights learned from texts and their labels (0 or 1), in the given order."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(PASSES):
        row = 0
        for grams, ends in text_buckets(texts):
            for a, b in zip(ends[:-1], ends[1:]):
                at, counts = np.unique(grams[a:b], return_counts=True)
                x = counts / np.sqrt(b - a)
                w = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[row]) * x
                z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
                n[at] += slope**2
                row += 1
    return weights(np.arange(BUCKETS)).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn the weights from at most ``rows`` labelled documents that are not held out.

    The bounded sample is written by all tasks that read the documents, and then trained on in one,
    in an order set by its hashes. Without labelled documents all weights are 0 and every score is 0.5.
    """
    picked = labelled_sample(docs, labels, "quality", rows)
    sample = written(picked.select("text", "label", F.xxhash64("doc_id").alias("place")), "quality")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        table = table.sort_by("place").combine_chunks()
        texts = table.column("text").cast(pa.large_string()).combine_chunks()
        learned = train(texts, table.column("label").to_numpy())
        used = np.flatnonzero(learned)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(learned[used])], names=["bucket", "weight"])

    found = sample.coalesce(1).mapInArrow(fit, "bucket long, weight float").toPandas()
    weights = np.zeros(BUCKETS, np.float32)
    weights[found["bucket"].to_numpy(np.int64)] = found["weight"].to_numpy(np.float32)
    return weights


def quality(text: str | Column, weights: np.ndarray) -> Column:
    """Probability (0 to 1) that a text is of good quality; an empty or NULL text gets that of the constant."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for grams, ends in text_buckets(texts):
            parts.append(np.add.reduceat(weights[grams].astype(np.float64), ends[:-1]) / np.sqrt(np.diff(ends)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30))))

    return score(text)
