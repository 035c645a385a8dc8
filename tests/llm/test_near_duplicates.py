"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from storelens.llm.components import components
from storelens.llm.near_duplicates import near_duplicates, without_duplicates
from tests.llm.rows import documents, odd_documents, with_clashing_columns


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}


def _groups(rows, words):
    """Smallest id of every row's group, by comparing all pairs."""
    sets = [_shingles(row[1], words) for row in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, row in zip(group, rows):
        smallest[g] = min(smallest.get(g, row[0]), row[0])
    return {row[0]: smallest[g] for g, row in zip(group, rows)}


def _corpus(seed):
    """Chains of edits, many copies of one text and texts that share a passage."""
    rng = random.Random(seed)
    vocabulary = [f"t{k}" for k in range(300)]
    passage = rng.choices(vocabulary, k=25)
    rows = []
    for _ in range(12):
        text = rng.choices(vocabulary, k=rng.randint(3, 60))
        for _ in range(rng.randint(1, 8)):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rows += [" ".join(passage + rng.choices(vocabulary, k=rng.randint(1, 15))) for _ in range(30)]
    rows += [rows[0]] * 10
    rng.shuffle(rows)
    return [(k, text) for k, text in enumerate(rows)]


def test_groups_equal_those_of_all_pairs(spark):
    for seed, words in ((1, 2), (2, 5)):
        rows = _corpus(seed)
        found = near_duplicates(documents(spark, rows), words=words).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == _groups(rows, words)
        assert all(r["n_shingles"] == len(_shingles(rows[r["doc_id"]][1], words)) for r in found)


def test_one_document_of_each_group_stays(spark):
    rows = _corpus(3)
    kept = without_duplicates(documents(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(_groups(rows, 5).values()))


def test_near_copies_with_one_id_or_none_are_reduced_to_one(spark):
    words = [f"word{k}" for k in range(60)]
    copies = [" ".join(words), " ".join(words[:-1]), " ".join(words[1:])]
    rows = [(1, copies[0]), (1, copies[1]), (None, "x " + copies[2]), (None, copies[2] + " y")]
    assert [row["doc_id"] for row in without_duplicates(documents(spark, rows)).collect()] == [1]
    assert without_duplicates(documents(spark, rows[2:])).count() == 1
    assert without_duplicates(documents(spark, rows[:2] + rows[:2])).count() == 1


def test_odd_documents(spark):
    docs = with_clashing_columns(odd_documents(spark))
    groups = near_duplicates(docs).collect()
    assert len(groups) == docs.count()
    assert all(r["component_id"] == r["doc_id"] for r in groups)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 1  # the repeated row
    assert near_duplicates(docs.where("false")).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(3, 3), (160, 130)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 100 for k in range(100, 161)}, 7: 7, **{k: 7 for k in range(200, 260)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
