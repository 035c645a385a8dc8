"""Exact token ids of texts from a public tokenizer file, in bounded memory.

Two things keep long and repetitive corpora affordable without changing a single id:

* Tokenizers that drop white space encode each white-space-separated piece on its
  own, so the ids of a piece are looked up when it was met before, once for many
  texts. Unseen pieces of Latin letters, digits and signs are normalised, split and
  mapped to bytes together, and only their unseen words go through the tokenizer's model.
* A text too long to encode at once is cut into overlapping chunks, encoded with the
  places of their tokens. Two neighbouring chunks are spliced where both start a word
  of the tokenizer at the same place: from there on the splitting into words no longer
  depends on what came before, and tokens never cross words. If the overlap holds no
  such place, it is widened.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Characters of a text encoded at once, and of the first overlap between two chunks.
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: Bytes of texts whose pieces are looked up together.
TOGETHER = 1 << 19
#: Pieces, and words of them, remembered per worker process before half of them are forgotten. A dictionary
#: quadruples its memory between 349,525 entries and the next one after some were deleted, so it is kept below that.
REMEMBERED = 349_000
#: Pieces, or many joined by spaces, whose characters belong to the same classes in every version of Unicode.
PLAIN = re.compile("[ -~\u00a1-\u024f]+")
NOT_ASCII = re.compile(r"[^\x00-\x7f]")
#: A normalizer that does to plain pieces what ``str.lower`` does, only slower.
LOWER_CASE = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
#: Stands between the ids of pieces: no vocabulary has so many tokens.
BETWEEN = b"\xff\xff\xff\xff"


@functools.lru_cache(maxsize=2)
def encoder_of(path: str) -> TextEncoder:
    """The encoder of a file, kept by the worker process for its next tasks."""
    return TextEncoder(path)


def without_newest(memory: dict) -> dict:
    """Keep what was learned first: frequent words turn up early, rare ones all the time.

    The result is a new dictionary, as one with deleted entries keeps their room and grows beyond it.
    """
    return dict(itertools.islice(memory.items(), REMEMBERED // 2))


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without begin, end or added special tokens."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer, pre_tokenizers, processors

        path = os.path.expandvars(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # No special tokens are added; places then count the space that a word may start with.
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added_bytes = [token.encode() for token in self.added]
        self.chunk, self.overlap = chunk, overlap
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        pattern = (steps[0].get("pattern") or {}).get("Regex", "")
        self.by_piece = self._drops_white_space(rules, steps[0], pattern)
        self.known: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.split_words = None
        if self.by_piece and [(s["type"], s.get("use_regex"), s.get("add_prefix_space")) for s in steps[1:]] == [
            ("ByteLevel", False, False)
        ]:
            self.split_words = regex.compile(f"{pattern}| ").findall
            to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.symbols = functools.lru_cache(1 << 10)(lambda letter: to_bytes.pre_tokenize_str(letter)[0][0])
            self.model = self.tokenizer.model
            normalizer = self.tokenizer.normalizer
            self.normalize = normalizer.normalize_str if normalizer else str
            if rules["normalizer"] == LOWER_CASE:
                self.normalize = str.lower

    @staticmethod
    def _drops_white_space(rules: dict, first: dict, pattern: str) -> bool:
        """Whether the file splits texts by a pattern that leaves white space out of every piece."""
        stripped = any(token.get("lstrip") or token.get("rstrip") for token in rules.get("added_tokens", []))
        return (
            first.get("type") == "Split"
            and first.get("behavior") == "Removed"
            and bool(first.get("invert"))
            and "[^\\s" in pattern
            and "\\s" not in pattern.replace("[^\\s", "")
            and " " not in pattern
            and not stripped
        )

    def ids(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return next(self.ids_of_each([text]))

    def ids_of_each(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """The :meth:`ids` of many texts, in their order; None has none."""
        held, size = [], 0
        for text in texts:
            text = text or b""
            if not self.by_piece or len(text) > self.chunk or any(token in text for token in self.added_bytes):
                yield from self._looked_up(held)
                yield self.long_ids(text.decode("utf-8", "replace")).tobytes()
                held, size = [], 0
                continue
            held.append(text)
            size += len(text)
            if size > TOGETHER:
                yield from self._looked_up(held)
                held, size = [], 0
        yield from self._looked_up(held)

    def _looked_up(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of texts from those of their pieces, each different piece being looked up once."""
        if not texts:
            return
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        met = split.values.dictionary_encode()
        pieces = met.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, pieces))
        missing = [piece for piece, ids in zip(pieces, found, strict=True) if ids is None]
        if missing:
            if len(self.known) + len(missing) > REMEMBERED:
                self.known = without_newest(self.known)
            self._learn(missing)
            found = [self.known[piece] if ids is None else ids for piece, ids in zip(pieces, found, strict=True)]
        found = pa.array(found, pa.large_binary()).take(met.indices)
        _, ends, ids = found.buffers()
        ids = memoryview(ids or b"")
        for begin, end in itertools.pairwise(np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()):
            yield bytes(ids[begin:end])

    def _learn(self, pieces: list[bytes]) -> None:
        joined = b" ".join(pieces).decode("utf-8", "replace")
        if self.split_words and PLAIN.fullmatch(joined):
            self._learn_plain(pieces, joined)
            return
        texts = dict(zip(pieces, joined.split(" "), strict=True))
        plain = [piece for piece, text in texts.items() if PLAIN.fullmatch(text)] if self.split_words else []
        if plain:
            self._learn_plain(plain, " ".join([texts.pop(piece) for piece in plain]))
        encoded = self.tokenizer.encode_batch_fast(list(texts.values()), add_special_tokens=False)
        for piece, found in zip(texts, encoded, strict=True):
            self.known[piece] = array("I", found.ids).tobytes()

    def _learn_plain(self, pieces: list[bytes], joined: str) -> None:
        """Learn pieces by their words; no step before the model looks across a space."""
        split = self.split_words(self.normalize(joined))  # with the spaces between the pieces
        words = self.words
        missing = set(split).difference(words)
        if missing:
            if len(words) + len(missing) > REMEMBERED:
                words = self.words = without_newest(words)
                missing = set(split).difference(words)
            missing = list(missing)
            mapped = NOT_ASCII.sub(lambda letter: self.symbols(letter[0]), "\n".join(missing)).split("\n")
            for word, symbols in zip(missing, mapped, strict=True):
                words[word] = array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()
            words[" "] = BETWEEN
        self.known.update(zip(pieces, b"".join(map(words.__getitem__, split)).split(BETWEEN), strict=True))

    def long_ids(self, text: str) -> np.ndarray:
        """The ids of a text of any length, encoded in overlapping chunks."""
        done: list[np.ndarray] = []
        begin, end = 0, self._end(text, self.chunk)
        ids, words = self._encode(text, begin, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                cut = max(begin, end - overlap)
                next_end = self._end(text, end + max(self.chunk, overlap))
                next_ids, next_words = self._encode(text, cut, next_end)
                # The last word may go on behind the end of its chunk.
                common = np.intersect1d(words[words >= cut][:-1], next_words)
                if len(common) or cut == begin:
                    break
                overlap *= 4
            if len(common):
                begin = common[len(common) // 2]
                done.append(ids[: np.flatnonzero(words == begin)[0]])
                skipped = np.flatnonzero(next_words == begin)[0]
                next_ids, next_words = next_ids[skipped:], next_words[skipped:]
            ids, words, end = next_ids, next_words, next_end
        return np.concatenate([*done, ids])

    def _end(self, text: str, end: int) -> int:
        """The end of a chunk, moved behind an added token that it would cut."""
        for token in self.added:
            at = text.find(token, max(0, end - len(token) + 1), end + len(token) - 1)
            if at >= 0:
                end = at + len(token)
        return min(len(text), end)

    def _encode(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk, and for each id the place where it starts a word, or -1 within a word."""
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        words, last = np.full(len(found.ids), -1, np.int64), None
        for k, (word, (start, _)) in enumerate(zip(found.word_ids, found.offsets)):
            if word is None or word != last:
                words[k] = begin + start
            last = word
        return np.array(found.ids, "<u4"), words
