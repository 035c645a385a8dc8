"""Hashes of words and word shingles, computed for whole Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: Texts are hashed in blocks of about this many bytes, which bounds the work arrays.
BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet:
    """Which bytes separate tokens and which kinds of bytes stick together.

    White space separates. With ``symbols``, runs of ASCII punctuation are tokens
    of their own; otherwise a token is any run without white space. With
    ``lower``, the letters A to Z count as a to z.
    """

    def __init__(self, symbols: bool = False, lower: bool = True):
        order = np.arange(256)
        if lower:
            order[ord("A") : ord("Z") + 1] += 32
        self.codes = scramble((order.astype(np.uint64) + np.uint64(1)) * _STEP)
        self.kinds = np.ones(256, np.uint8)
        if symbols:
            for byte in range(128):
                if not chr(byte).isalnum():
                    self.kinds[byte] = 2
        for byte in WHITE_SPACE:
            self.kinds[byte] = 0
            self.codes[byte] = 0


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts as (first row, bytes, row boundaries); NULL is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        yield row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def token_hashes(data: np.ndarray, bounds: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, and for each row boundary the number of tokens before it."""
    kinds = alphabet.kinds[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kinds[1:] != kinds[:-1]
    begins[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(begins & (kinds > 0))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    first = starts[0]
    places = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(places.max() + 1, np.uint64(0x100000001B3)))
    hashes = np.add.reduceat(alphabet.codes[data[first:]] * powers[places], starts - first)
    return scramble(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(tokens: np.ndarray, words: int) -> np.ndarray:
    """Hashes of every run of ``words`` consecutive tokens."""
    size = max(0, len(tokens) - words + 1)
    total = np.full(size, np.uint64(words))
    for k in range(words):
        total = scramble(total * _STEP + tokens[k : k + size])
    return total


def shingle_sets(column: pa.Array, words: int, alphabet: Alphabet) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for _, data, bounds in text_blocks(column):
        tokens, before = token_hashes(data, bounds, alphabet)
        shingles = shingle_hashes(tokens, words)
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= words:
                yield np.unique(shingles[a : b - words + 1])
            else:
                yield shingle_hashes(tokens[a:b], b - a) if b > a else np.zeros(0, np.uint64)
