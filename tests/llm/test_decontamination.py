"""Benchmark items in documents, against a comparison of all windows."""

import random
import re

from storelens.llm.decontamination import find_leaks
from tests.llm.rows import documents, odd_documents, with_clashing_columns


def _shingles(words):
    return {" ".join(words[k : k + 5]) for k in range(len(words) - 4)}


def _expected(docs, items):
    found = set()
    for doc_id, text in docs:
        words = re.findall(r"\w+", text.lower())
        held = _shingles(words)
        for item_id, item in items:
            wanted = re.findall(r"\w+", item.lower())
            if held.isdisjoint(_shingles(wanted)):
                continue
            for k in range(5 - len(wanted), len(words) - 4):
                a, b = _shingles(words[max(k, 0) : k + len(wanted)]), _shingles(wanted)
                if b and sum(map(len, a & b)) >= 0.8 * sum(map(len, a | b)):
                    found.add((doc_id, item_id))
    return found


def test_leaks_equal_those_of_all_windows(spark):
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in "bcdfgh" for b in ("a", "ee", "iou", "unter")]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(3, 60)))) for k in range(30)]
    docs = []
    for k in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 120))
        leak = rng.choice(items)[1].split()
        if k % 3 == 1:
            leak[len(leak) // 2] = "changed"
        if k % 3 < 2:
            place = rng.randint(0, len(words))
            words[place:place] = [w.upper() + rng.choice(["", ",", "."]) for w in leak]
        docs.append((k, " ".join(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = _expected(docs, items)
    for block_rows in (1_000_000, 200):
        leaks = find_leaks(documents(spark, docs), benchmark, block_rows, exhaustive=True)
        assert {(row["doc_id"], row["item_id"]) for row in leaks.collect()} == expected
    assert len(expected) > 20


def test_edited_items_are_found_as_by_comparing_all_windows(spark):
    """Items with words cut off, put in or changed, amid other words and at either end of a document."""
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("a", "ee", "iou", "unter", "ovement")]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([12, 38, 59, 120])))) for k in range(40)]
    docs = []
    for k in range(240):
        leak = items[k % len(items)][1].split()
        cut = rng.randint(0, len(leak) // 5)
        if k % 4 == 0:
            leak = leak[: len(leak) - cut]
        elif k % 4 == 1:
            leak = leak[cut:]
        elif k % 4 == 2:
            leak.insert(rng.randint(0, len(leak)), "added")
        else:
            leak[rng.randrange(len(leak))] = "changed"
        before, after = (rng.choices(vocabulary, k=rng.choice([0, 80])) for _ in range(2))
        docs.append((k, " ".join(before + leak + after)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(documents(spark, docs), benchmark, exhaustive=True)
    expected = _expected(docs, items)
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == expected
    assert len(expected) > 100
    by_print = {(row["doc_id"], row["item_id"]) for row in find_leaks(documents(spark, docs), benchmark).collect()}
    assert by_print <= expected and len(by_print) >= 0.9 * len(expected)


def test_odd_documents_and_items(spark):
    docs = with_clashing_columns(odd_documents(spark))
    items = [(1, "two three four five six"), (2, None), (3, ""), (4, "one"), (None, "id as before another text"), (5, "two three four five six")]
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 as doc_id")
    for exhaustive in (False, True):
        leaks = find_leaks(docs, benchmark, exhaustive=exhaustive).collect()
        assert {(row["doc_id"], row["item_id"]) for row in leaks} == {(1, 1), (1, 5)}
    assert find_leaks(docs.where("false"), benchmark).count() == 0
    assert find_leaks(docs, benchmark.where("false")).count() == 0
