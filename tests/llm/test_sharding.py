"""Jump consistent hashing: who moves when a shard is added, and how rows are numbered."""

import numpy as np

from storelens.llm.sharding import jump, shard_rows
from tests.llm.rows import odd_documents, with_clashing_columns


def _jump_one(key: int, shards: int) -> int:
    """The rule for a single key, in plain integers."""
    place, ahead = -1, 0
    while ahead < shards:
        place = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((place + 1) * (2**31 / ((key >> 33) + 1)))
    return place


def test_jump_follows_the_rule_for_single_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, 300, np.uint64)
    for shards in (1, 2, 16, 1000):
        assert jump(keys, shards).tolist() == [_jump_one(int(k), shards) for k in keys]


def test_growing_moves_rows_into_the_new_shard_only():
    keys = np.random.default_rng(2).integers(0, 2**64, 50_000, np.uint64)
    before, after = jump(keys, 16), jump(keys, 17)
    moved = before != after
    assert set(after[moved]) == {16}
    assert abs(moved.mean() - 1 / 17) < 0.01
    assert np.bincount(before).min() > 0.9 * len(keys) / 16


def test_slots_have_no_gaps_and_odd_rows_get_a_place(spark):
    docs = with_clashing_columns(odd_documents(spark)).repartition(3)
    rows = shard_rows(docs, "doc_id", 4).collect()
    assert len(rows) == docs.count()
    slots = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({row["shard"] for row in rows if row["doc_id"] == 1}) == 1


def test_an_empty_table_stays_empty(spark):
    assert shard_rows(odd_documents(spark).where("false"), "doc_id", 4).count() == 0
