"""Toxicity scores from a learned lexicon whose terms are recognised when misspelled.

The lexicon holds the words that labelled toxic documents use far more often than chance
allows. A document is scored by the terms it holds: spelled right or not, alone or crowded
in a few sentences, and whether they stand in quotation marks, which sets reported
speech apart from abuse. A small logistic regression weighs these counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.lexicon import Lexicon, allowed_edits
from storelens.llm.tables import labelled_sample, written

#: Labelled documents learned from.
SAMPLE_ROWS = 20_000
#: Terms kept, those with the strongest evidence first.
TERMS = 5_000
#: Words before and after a term that belong to its context.
WINDOW = 12
#: Share of false terms to expect among all words of the sample.
CHANCE = 0.05
OPENING, CLOSING = "\"'“„«‚‘»", "\"'”“»’‘«"
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”„«»‚‘’¡¿…–—"
#: Words remembered per worker process before the memory starts anew.
REMEMBERED = 50_000


class ToxicTerms:
    """Counts a lexicon's terms in texts."""

    def __init__(self, terms: dict[str, int]):
        self.lexicon = Lexicon(terms)
        self.known: dict[str, tuple[str, int] | None] = {}

    def find(self, text: str) -> tuple[list[str], list[int]]:
        """The text's words and the places of those that match a term."""
        words, known = text.split(), self.known
        missing = {word for word in words if word not in known}
        if missing:
            if len(known) + len(missing) > REMEMBERED:
                known.clear()
                missing = set(words)
            for word in missing:
                known[word] = self.lexicon.match(word.strip(EDGES).lower())
        return words, [k for k, word in enumerate(words) if known[word]]

    def features(self, text: str | None) -> list[float]:
        """Right and misspelled terms outside quotations, terms in quotations, most terms in one context."""
        words, places = self.find(text or "")
        right = wrong = quoted = crowd = 0
        open_places: list[int] = []
        for place in places:
            before, after = words[max(0, place - WINDOW) : place + 1], words[place : place + WINDOW + 1]
            if any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in after):
                quoted += 1
                continue
            if self.known[words[place]][1]:
                wrong += 1
            else:
                right += 1
            open_places = [p for p in open_places if place - p <= WINDOW] + [place]
            crowd = max(crowd, len(open_places))
        return [math.log1p(right), math.log1p(wrong), math.log1p(quoted), math.log1p(crowd)]


@dataclass
class ToxicityModel:
    """Terms with their allowed edits, and the weights of the counts (the last is the constant)."""

    terms: dict[str, int]
    weights: list[float]


def _strong_words(words: DataFrame, toxic: int, clean: int, vocabulary: int) -> DataFrame:
    """Words whose documents are toxic more often than chance allows (Chernoff bound over all words)."""
    base = toxic / (toxic + clean)
    share = F.col("toxic") / F.col("docs")
    surprise = F.col("toxic") * F.log(share / base) + F.when(
        share < 1, (F.col("docs") - F.col("toxic")) * F.log((1 - share) / (1 - base))
    ).otherwise(0.0)
    return words.where((F.col("toxic") > 0) & (share > max(0.5, base))).withColumn("surprise", surprise).where(
        F.col("surprise") >= math.log(max(vocabulary, 1) / CHANCE)
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn terms and weights from at most ``rows`` labelled documents that are not held out.

    A term keeps its tolerance for misspelling only if the misspelled words of the sample
    are mostly used in toxic documents too. Without documents of both labels the model
    has no terms and scores every text alike.
    """
    sample = written(labelled_sample(docs, labels, "toxic", rows), "toxicity")
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, [0.0] * 4 + [math.log((toxic + 0.5) / (clean + 0.5))])

    bare = F.regexp_replace(F.lower("word"), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    used = (
        sample.select("doc_id", "label", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word"))
        .select("doc_id", "label", bare.alias("word"))
        .where("word <> ''")
        .distinct()
    )
    words = written(used.groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("docs")), "toxicity")
    strong = _strong_words(words, toxic, clean, words.count()).orderBy(F.desc("surprise"), "word").limit(TERMS)
    exact = [row["word"] for row in strong.select("word").collect()]
    terms = {term: allowed_edits(term) for term in exact}

    @F.pandas_udf("string")
    def misspelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for batch in batches:
            found = [lexicon.match(word) for word in batch]
            yield pd.Series([f[0] if f and f[1] else None for f in found], dtype=object)

    # Spark would run the function once for the filter and once for the result if it took it for deterministic.
    used_wrong = words.select(misspelled.asNondeterministic()("word").alias("term"), "toxic", "docs").where("term is not null")
    doubtful = used_wrong.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where("2 * toxic < docs")
    terms |= {row["term"]: 0 for row in doubtful.collect()}

    @F.pandas_udf("array<double>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ToxicTerms(terms)
        for batch in batches:
            yield pd.Series([finder.features(text) for text in batch])

    found = sample.select("label", counts("text").alias("x")).groupBy("label", "x").count().toPandas()
    return ToxicityModel(terms, _fit(np.array(found["x"].tolist()), found["label"].to_numpy(), found["count"].to_numpy()))


def _fit(x: np.ndarray, y: np.ndarray, times: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Logistic regression by Newton's method, with a constant as the last weight.

    Weights below 0 are set to 0: a term never makes a text less toxic.
    """
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    free = np.ones(x.shape[1], bool)
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (times * (y - p)) - penalty @ weights
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + penalty
        weights[free] += np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        below = (weights < 0) & (np.arange(len(weights)) < len(weights) - 1)
        weights[below], free[below] = 0.0, False
    return weights.tolist()


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; a NULL or empty text gets that of a text without terms."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = ToxicTerms(model.terms)
        weights = np.array(model.weights)
        for batch in batches:
            x = np.array([finder.features(text.as_py()) for text in batch]).reshape(-1, 4)
            yield pa.array(1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1]))))

    return score(text)
