"""Fingerprint likeness against the paragraph digests themselves."""

import random

from pyspark.sql import functions as F

from storelens.llm import fingerprints
from tests.llm.rows import odd_documents


def _pairs(spark, count):
    rng = random.Random(6)
    rows = []
    for k in range(count):
        shared = [rng.getrandbits(60) for _ in range(rng.choice([0, 1, 5, 80]))]
        sides = [[rng.getrandbits(60) for _ in range(rng.choice([0, 0, 1, 3, 40]))] for _ in range(2)]
        rows.append((k, shared + sides[0], sides[1] + shared))
    return rows, spark.createDataFrame(rows, "pair long, left array<long>, right array<long>")


def test_likeness_is_the_share_of_common_digests(spark):
    rows, pairs = _pairs(spark, 300)
    found = dict(fingerprints.likeness(pairs).collect())
    for pair, left, right in rows:
        either = set(left) | set(right)
        expected = len(set(left) & set(right)) / len(either) if either else 1.0
        assert abs(found[pair] - expected) < 1e-12


def test_pairs_that_cannot_be_peeled_are_tried_with_larger_tables(spark, monkeypatch):
    rows, pairs = _pairs(spark, 40)
    expected = sorted(fingerprints.likeness(pairs).collect())
    sizes, compared = [], fingerprints._compared
    monkeypatch.setattr(fingerprints, "SPACE", 0.05)
    monkeypatch.setattr(fingerprints, "_compared", lambda p, space: sizes.append(space) or compared(p, space))
    assert sorted(fingerprints.likeness(pairs).collect()) == expected
    assert len(sizes) > 1


def test_pairs_tried_again_are_picked_without_a_shuffle(spark, monkeypatch, capsys):
    tried, compared = [], fingerprints._compared
    monkeypatch.setattr(fingerprints, "SPACE", 0.05)
    monkeypatch.setattr(fingerprints, "_compared", lambda p, space: tried.append(p) or compared(p, space))
    monkeypatch.setattr(fingerprints, "written", lambda df, name: df.localCheckpoint())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fingerprints.likeness(_pairs(spark, 40)[1])
        tried[1].explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_differences_are_the_digests_of_one_side(spark):
    rows, pairs = _pairs(spark, 100)
    found = {row["pair"]: (row["only_left"], row["only_right"]) for row in fingerprints.differences(pairs).collect()}
    assert found == {k: (sorted(set(a) - set(b)), sorted(set(b) - set(a))) for k, a, b in rows}


def test_more_digests_make_more_tasks(spark, monkeypatch):
    """A task holds the cells of a bounded number of digests, and the result is the same."""
    rows, pairs = _pairs(spark, 200)
    expected = sorted(fingerprints.differences(pairs).collect())
    monkeypatch.setattr(fingerprints, "TASK_DIGESTS", 500)
    digests = sum(len(left) + len(right) for _, left, right in rows)
    assert fingerprints._compared(pairs, fingerprints.SPACE).rdd.getNumPartitions() == 1 + digests // 500 > 8
    assert sorted(fingerprints.differences(pairs).collect()) == expected


def test_no_digest_carries_the_lists_of_its_pair(spark, capsys):
    fingerprints._compared(_pairs(spark, 3)[1], fingerprints.SPACE).explain()
    unfolded = [line for line in capsys.readouterr().out.split("\n") if "Generate" in line and "[digest#" in line]
    assert unfolded and not any("left#" in line or "right#" in line for line in unfolded)


def test_a_missing_side_gives_no_differences(spark):
    pairs = spark.createDataFrame([(1, [5, 6], None), (2, None, None), (3, [5], [])], "pair long, left array<long>, right array<long>")
    found = sorted(tuple(row) for row in fingerprints.differences(pairs).collect())
    assert found == [(1, [], [], 1.0), (2, [], [], 1.0), (3, [5], [], 0.0)]
    assert sorted(map(tuple, fingerprints.likeness(pairs).collect())) == [(1, 1.0), (2, 1.0), (3, 0.0)]


def test_differing_paragraphs_are_told(spark):
    texts = spark.createDataFrame([(1, "same\nold line\nend", "same\nnew line\nend")], "pair long, a string, b string")
    pairs = texts.select("*", *[fingerprints.paragraph_digests(c).alias(n) for c, n in (("a", "left"), ("b", "right"))])
    found = texts.join(fingerprints.differences(pairs), "pair").select(
        fingerprints.differing_paragraphs("a", "only_left"), fingerprints.differing_paragraphs("b", "only_right")
    )
    assert [tuple(row) for row in found.collect()] == [(["old line"], ["new line"])]


def test_a_word_put_into_a_long_line_changes_few_digests(spark):
    """Lines made up for the test: with spaces and without, in Latin and other letters."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    lines = [" ".join(words), "".join(rng.choices("ABCDEFGHIJKLMNOPabcdefghijklmnop", k=6000))]
    lines.append(" ".join(" ".join([word] * 30) for word in words[:40]))
    lines.append("".join(rng.choices("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往", k=3000)))
    rows = [(k, line, line[:at] + "inserted " + line[at:]) for k, (line, at) in enumerate((x, at) for x in lines for at in (0, 1000))]
    texts = spark.createDataFrame(rows, "pair long, a string, b string")
    own, edited = fingerprints.paragraph_digests("a"), fingerprints.paragraph_digests("b")
    changed = texts.select(F.size(own).alias("n"), F.size(F.array_except(own, edited)).alias("lost")).collect()
    assert all(row["n"] > 20 and row["lost"] <= 3 for row in changed), changed


def test_equal_texts_have_equal_fingerprints_and_edits_change_them(spark):
    texts = ["first line\nsecond line", "first line\nsecond line", "first line\nsecond lime", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    print_of = fingerprints.fingerprint(fingerprints.paragraph_digests("text"))
    prints = dict(docs.select("doc_id", fingerprints.shown(print_of)).collect())
    assert prints[0] == prints[1] != prints[2]
    assert prints[3] == prints[4] == ""


def test_odd_documents_have_digests(spark):
    odd = odd_documents(spark).select(F.size(fingerprints.paragraph_digests("text")).alias("n")).collect()
    assert sorted(row["n"] for row in odd)[:2] == [0, 0]
    assert fingerprints.likeness(_pairs(spark, 3)[1].where("false")).count() == 0


def test_versions_of_each_row_are_compared(spark):
    """Odd texts against the text with a line more, and against no text at all."""
    texts = odd_documents(spark).select(F.monotonically_increasing_id().alias("row"), "text")
    longer, digests = F.concat(F.coalesce("text", F.lit("")), F.lit("\none line more")), fingerprints.paragraph_digests
    rows = texts.select("row", digests("text").alias("own"), digests(longer).alias("longer"), digests(F.lit("")).alias("none"))
    found = fingerprints.compare_versions(rows, "row", "own", {"longer": "longer", "nothing": "none"}).collect()
    assert len(found) == texts.count()
    for row in found:
        own, other = set(row["own"]), set(row["longer"])
        assert row["only_in_longer"] == sorted(other - own) and row["not_in_longer"] == sorted(own - other)
        assert row["near_longer"] == len(own & other) / len(own | other) and row["near_nothing"] == (not own)


def test_scored_versions_write_no_digests(spark, monkeypatch):
    """The likeness is the same, and only numbers are written for it."""
    tables = []
    monkeypatch.setattr(fingerprints, "written", lambda df, name: tables.append(df.dtypes) or df.localCheckpoint())
    rows = _pairs(spark, 60)[1]
    listed = fingerprints.compare_versions(rows, "pair", "left", {"other": "right"}).select("pair", "near_other")
    assert any(kind == "array<bigint>" for columns in tables for _, kind in columns)
    tables.clear()
    scored = fingerprints.compare_versions(rows, "pair", "left", {}, {"other": "right"}).select("pair", "near_other")
    assert not any(kind.startswith("array") for columns in tables for _, kind in columns)
    assert sorted(scored.collect()) == sorted(listed.collect())
