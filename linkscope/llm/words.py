"""Hashes of words and word sequences for whole batches of texts at once.

Works on the bytes of an Arrow column without making a Python string per word.  Words stand
between the characters U+0020 and U+0009 to U+000D.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
AS_IS = np.arange(256, dtype="u1")
LOWER = AS_IS.copy()
LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20_240_229)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, "u8")
_PLACES = _RANDOM.integers(0, 2**64, 64, "u8") | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, "u8"), np.ones(1, "u8")]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column in a row, and the bounds of each text."""
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, "i8" if wide else "i4")[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype("i8")
    data = np.frombuffer(data, "u1") if data else np.empty(0, "u1")
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for at, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, "u8")
            steps[0] = 1
            _POWERS[at] = np.multiply.accumulate(steps)
    return _POWERS


@dataclass
class Words:
    """The words of a batch: ``hashes``, byte bounds, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, letters: np.ndarray = AS_IS, between: np.ndarray = SPACE) -> Words:
        """Words stand between the bytes marked in ``between`` and are hashed as ``letters`` writes them."""
        data, bounds = text_bytes(column)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~between[data]
        starts = inside[:-1].copy()
        starts[1:] &= ~inside[:-2]
        heads = bounds[:-1][bounds[:-1] < len(data)]
        starts[heads] = inside[heads]
        ends = inside[:-1] & ~inside[1:]
        lasts = bounds[1:][bounds[1:] > 0] - 1
        ends[lasts] = inside[lasts]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = _powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_BYTE_CODES[letters[data]] * up[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        return cls(data, starts, ends, hashes, np.searchsorted(starts, bounds))

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of_word(self) -> np.ndarray:
        """For every word the number of its text in the batch."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every ``length`` words in a row within one text, and its first word."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.empty(0, "u8"), np.empty(0, "i8")
        sums = self.hashes[:n] * _PLACES[0]
        for at in range(1, length):
            sums = sums + self.hashes[at:at + n] * _PLACES[at]
        text = self.text_of_word()
        first = np.flatnonzero(text[:n] == text[length - 1:])
        return mix(sums[first]), first
