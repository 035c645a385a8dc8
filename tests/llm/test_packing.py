"""Packed sequences: no gap, no overlap, nothing lost, and as few as best-fit decreasing needs."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storelens.llm import packing
from tests.llm.rows import documents, odd_documents, with_clashing_columns

needs_tokenizer = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
TOKENIZER = os.path.join("$TOKENIZER_DIR", "word_bpe_49k.json")


def _sequences(lengths, capacity):
    """The number of sequences when every piece is placed on its own."""
    rooms, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        if at == len(rooms):
            room, opened = capacity, opened + 1
        else:
            room = rooms.pop(at)
        insort(rooms, room - length)
    return opened


@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=60))))
def test_plan_is_best_fit_decreasing(case):
    capacity, lengths = case
    taken, numbers = defaultdict(list), defaultdict(list)
    for length, first, last, sequence, each, offset in packing.plan(Counter(lengths), capacity):
        for k in range(last - first):
            numbers[length].append(first + k)
            start = offset + k % each * length
            taken[sequence + k // each].append((start, start + length))
    assert {length: sorted(found) for length, found in numbers.items()} == {
        length: list(range(n)) for length, n in Counter(lengths).items()
    }
    for spans in taken.values():
        ends = [0, *[end for _, end in sorted(spans)]]
        assert [start for start, _ in sorted(spans)] == ends[:-1] and ends[-1] <= capacity
    assert len(taken) == _sequences(lengths, capacity)


def test_plan_stays_small_for_a_large_corpus():
    rng = random.Random(1)
    pieces = {length: rng.randrange(1, 10**9) for length in range(1, 2049)}
    runs = packing.plan(pieces, 2048)
    assert sum(last - first for _, first, last, *_ in runs) == sum(pieces.values())
    assert len(runs) < 50_000


@needs_tokenizer
def test_documents_come_back_from_their_sequences(spark, sf_tiny):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.expandvars(TOKENIZER))
    expected = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    rows = packing.pack_documents(docs, TOKENIZER, 0, 100).select("*", packing.ids_checksum("ids").alias("crc")).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(found[row["doc_id"]]) == 100 * row["piece"] and row["length"] == len(row["ids"])
        assert row["crc"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        found[row["doc_id"]] += row["ids"]
        sequences[row["sequence_id"]].append((row["offset"], row["offset"] + row["length"]))
    assert found == expected
    for spans in sequences.values():
        ends = [0, *[end for _, end in sorted(spans)]]
        assert [start for start, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 100
    assert len(sequences) == _sequences([row["length"] for row in rows], 100)


@needs_tokenizer
def test_odd_documents(spark):
    docs = with_clashing_columns(odd_documents(spark))
    found = packing.pack_documents(docs, TOKENIZER, 0, 2048).collect()
    assert sum(row["piece"] == 0 for row in found) == docs.count()
    assert sum(row["ids"] == [0] and row["piece"] == 0 for row in found) == 3
    assert packing.pack_documents(documents(spark, [(1, "x")]).where("false"), TOKENIZER, 0, 2048).count() == 0
