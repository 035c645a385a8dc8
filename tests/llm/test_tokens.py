"""Token counts and token files against the tokenizer library on whole texts."""

import os
import sys
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from storelens.llm import token_counts, token_files, tokenizing
from storelens.llm.tokenizing import TextEncoder
from tests.llm.rows import documents, odd_documents, with_clashing_columns

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
WORDS = os.path.join("$TOKENIZER_DIR", "word_bpe_49k.json")


def _whole(name: str, text: str) -> list[int]:
    return Tokenizer.from_file(os.path.join(FOLDER, name)).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_spliced_at_common_words_equal_the_whole_text(name):
    rng = np.random.default_rng(3)
    parts = ["the ", "it's ", "  ", "\n", "12345", "ß", "é", "###", "<|endoftext|>", "don't", "漢字", "abcdefgh", " a", " "]
    encoder = TextEncoder(os.path.join(FOLDER, name), chunk=50, overlap=6)
    for _ in range(60):
        text = "".join(rng.choice(parts, rng.integers(1, 200)))
        assert encoder.long_ids(text).tolist() == _whole(name, text)
        assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == _whole(name, text)


@pytest.mark.parametrize("text", ["x" * 2_000, "x" * 300 + " y " + "z!" * 900, " " * 500, ""])
def test_words_longer_than_a_chunk_widen_the_overlap(text):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(os.path.join(FOLDER, name), chunk=64, overlap=8)
        assert encoder.long_ids(text).tolist() == _whole(name, text)


def test_counts_of_odd_documents(spark):
    docs = with_clashing_columns(odd_documents(spark))
    counted = sorted(token_counts.count_tokens(docs, WORDS, 50).collect(), key=str)
    texts = docs.select("doc_id", "text").collect()
    expected = [(r[0], len((r[1] or "").encode()), len(_whole("word_bpe_49k.json", r[1] or ""))) for r in texts]
    assert [tuple(r) for r in counted] == sorted([(*e, e[2] > 50) for e in expected], key=lambda r: str(_row(counted, r)))


def _row(rows, values):
    return type(rows[0])(**dict(zip(rows[0].__fields__, values)))


def test_files_give_back_every_document_in_order(spark):
    docs = with_clashing_columns(odd_documents(spark))
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(docs, path, WORDS, end_id=1)
    stored = {}
    for row in token_files.read_token_files(spark, path).collect():
        stored.setdefault(row["doc_id"], []).append(row["ids"])
    expected = {}
    for row in docs.collect():
        expected.setdefault(row["doc_id"], []).append(_whole("word_bpe_49k.json", row["text"] or "") + [1])
    assert {k: sorted(v) for k, v in stored.items()} == {k: sorted(v) for k, v in expected.items()}

    described = token_files.describe_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in described][0] is None
    ids = [r["doc_id"] for r in described][1:]
    assert ids == sorted(ids)
    before = 0
    for row in described:
        assert row["start"] == before
        sums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected[row["doc_id"]]]
        assert row["ids_crc32"] in sums
        before += row["n_tokens"]


def test_a_wanted_document_is_found_through_the_files_index(spark):
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(documents(spark, [(k, f"text {k}") for k in range(50)]), path, WORDS, end_id=1)
    wanted = token_files.read_token_files(spark, path).where("doc_id = 17")
    assert "EqualTo(doc_id,17)" in wanted._jdf.queryExecution().toString()
    assert wanted.first()["ids"] == _whole("word_bpe_49k.json", "text 17") + [1]


def test_an_empty_table_gives_readable_files(spark):
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(documents(spark, []), path, WORDS, end_id=1)
    assert token_files.describe_token_files(spark, path).count() == 0


def test_unseen_pieces_keep_the_ids_of_the_library_when_memory_is_full(monkeypatch):
    # Invented texts: signs, accents, letters that change when lower-cased, added tokens, other scripts.
    monkeypatch.setattr(tokenizing, "REMEMBERED", 12)
    encoder = TextEncoder(WORDS)
    texts = [
        "Don't say 'S or 's''ll, 42 times!",
        "ǅungla İstanbul straße ªº ½ x² a­b",
        "<|endoftext|>x <|endoftext|> é é",
        "a\u0085b c\x1cd “quoted” 日本語 рус",
        " ".join(f"word{k}-{k}" for k in range(40)),
        "",
    ]
    for text in texts * 2:
        assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == _whole("word_bpe_49k.json", text), text


def test_remembered_words_take_bounded_memory(monkeypatch):
    """Invented words, many more than are remembered: the dictionaries don't grow beyond their number."""
    monkeypatch.setattr(tokenizing, "REMEMBERED", 340)
    encoder = TextEncoder(WORDS)
    for k in range(200):
        encoder.ids(" ".join(f"w{chr(97 + k % 26)}{chr(97 + i % 26)}{k * 50 + i}" for i in range(50)).encode())
    room = sys.getsizeof(dict.fromkeys(range(340)))
    assert sys.getsizeof(encoder.known) <= room and sys.getsizeof(encoder.words) <= 2 * room


def test_unseen_pieces_of_many_texts_are_learned_together(monkeypatch):
    """Invented texts: each has ids of its own, but the pieces that are new in them are learned at once."""
    encoder, learned = TextEncoder(WORDS), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (learned.append(len(pieces)), learn(pieces)))
    texts = [f" Text{k}, the {k}th\tof  M\u00c4NY\n" for k in range(200)] + ["", " \r\n", "the <|endoftext|> end", None, "x y " * 20_000, "last"]
    found = encoder.ids_of_each([text and text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [_whole("word_bpe_49k.json", text or "") for text in texts]
    assert len(learned) <= 3
