"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

Texts are read as UTF-8 bytes straight from the Arrow buffers.  A word is a run
of bytes that a 256-entry table marks as word bytes; non-ASCII bytes always
belong to words, so no character is ever split.  Hashes are 64 bits wide and
depend only on the text, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; working arrays take about 40 times this.
PIECE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes) -> np.ndarray:
    """A value per byte, 0 for separators; A-Z share the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: Words separated by white space: space, tab, line breaks.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
#: Words of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of string arrays; keeps the powers it needs between calls."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.up = _powers(PIECE_BYTES, _ODD)
        self.down = _powers(PIECE_BYTES, _INVERSE)

    def _grow(self, n: int) -> None:
        if n > len(self.up):
            self.up, self.down = _powers(n, _ODD), _powers(n, _INVERSE)

    def pieces(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, word hashes, bounds): row i's words are hashes[bounds[i]:bounds[i+1]].

        A NULL text has no words.  A text longer than a piece is a piece of its own.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < n:
            end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
            end = min(n, max(end, row + 1))
            yield (row, *self._words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]))
            row = end

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._grow(len(data))
        values = self.table[data]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[offsets < len(data)]
        first[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
        values *= self.up[:len(data)]
        hashes = mix(np.add.reduceat(values, starts) * self.down[starts])
        return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words; shorter non-empty input is one shingle."""
    if len(words) < size:
        size = len(words)
    if not size:
        return np.empty(0, np.uint64)
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = (out + words[i:i + n]) * _ODD
        out ^= out >> np.uint64(29)
    return mix(out)
