"""Phrases against counts of plain Python lists."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from storelens.llm import collocations
from tests.llm.rows import documents, odd_documents, with_clashing_columns


def _expected(rows, longest, least, top, absorbed):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        n = sum(a for phrase, a in found.items() if len(phrase) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in candidates.items():
            inside = (
                len(p) > len(phrase) and 100 * b >= absorbed * a
                and any(p[k : k + len(phrase)] == phrase for k in range(len(p) - len(phrase) + 1))
                for p, b in candidates.items()
            )
            if any(inside):
                continue
            cuts = [(1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def _compare(docs, **limits):
    rows = [(row["text"], row["lang"]) for row in docs.select("text", "lang").collect()]
    found = sorted(tuple(row) for row in collocations.collocations(docs, **limits).collect())
    assert found == _expected(rows, **{"longest": 5, "top": 2000, "absorbed": 100} | limits)
    return found


def test_phrases_of_a_folder(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_ROWS", 2_000)
    monkeypatch.setattr(collocations, "TABLE_ROWS", 200)
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    assert len(_compare(docs, least=5)) > 100
    assert len(_compare(docs, least=4, longest=3, top=7, absorbed=60)) > 7


def test_odd_documents(spark):
    docs = with_clashing_columns(odd_documents(spark))
    assert _compare(docs, least=2)
    assert _compare(docs.withColumn("text", F.upper("text")), least=2)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_repeated_words_overlap_and_breaks_part_phrases(spark):
    rows = [(1, "no no no no"), (2, "big apple, big apple\nbig apple pie"), (3, "a b c. a b\tc!a b  C")]
    found = {row[2]: row[3] for row in _compare(documents(spark, rows), least=3)}
    assert found["big apple"] == 3 and found["a b c"] == 3 and found["no no"] == 3


def test_equal_scores_are_ordered_by_occurrences_and_text(spark):
    rows = [(k, f"{a} {b}") for k, (a, b) in enumerate([("u", "v"), ("y", "z"), ("é", "z2")] * 3)]
    assert [row[2] for row in _compare(documents(spark, rows), least=3)] == ["u v", "y z", "é z2"]
