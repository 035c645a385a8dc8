"""Fuzzy lexicon and toxicity scores; the insults are made-up words."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm.lexicon import Lexicon
from storelens.llm.toxicity import learn_toxicity, toxicity
from tests.llm.rows import documents, odd_documents, with_clashing_columns


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.text("abc", min_size=1, max_size=7), st.integers(0, 2), max_size=6), st.text("abcd", max_size=8))
def test_the_automaton_finds_what_edit_distance_finds(terms, word):
    near = [(d, term) for term, edits in terms.items() if (d := _distance(term, word)) <= edits]
    assert Lexicon(terms).match(word) == (min(near)[::-1] if near else None)


def _labelled(spark, rows=600):
    rng = random.Random(4)
    plain = [f"word{k}" for k in range(200)]
    texts, labels = [], []
    for k in range(rows):
        words = rng.choices(plain, k=40)
        toxic = k % 4 == 0
        if toxic:
            words[10:10] = rng.choices(["snorfbag", "glimpwit"], k=3)
        texts.append((k, " ".join(words)))
        labels.append((k, 1, int(toxic)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_misspelled_insults_score_high_and_quoted_ones_low(spark):
    docs, labels = _labelled(spark)
    model = learn_toxicity(docs, labels)
    assert set(model.terms) == {"snorfbag", "glimpwit"}
    cases = {
        "you are a snorfbag and a glimpwit": True,
        "you snorfbag, you gl1mpwit!": True,
        "SNORFBAG snorffbag glimpwit": True,
        'the court heard that he wrote "you snorfbag" in a letter': False,
        "a calm text about bags": False,
        "": False,
    }
    scored = documents(spark, list(enumerate(cases))).select("text", toxicity("text", model).alias("score")).collect()
    assert {row["text"]: row["score"] >= 0.5 for row in scored} == cases


def test_odd_documents_get_a_score(spark):
    docs, labels = _labelled(spark, 200)
    odd = with_clashing_columns(odd_documents(spark))
    scores = [row[0] for row in odd.select(toxicity("text", learn_toxicity(docs, labels))).collect()]
    assert len(scores) == odd.count() and all(0 <= score < 0.5 for score in scores)


def test_without_labels_every_text_scores_alike(spark):
    docs, labels = _labelled(spark, 20)
    model = learn_toxicity(docs, labels.where("false"))
    assert len({row[0] for row in docs.select(toxicity("text", model)).collect()}) == 1
    assert docs.where("false").select(toxicity("text", model)).count() == 0
