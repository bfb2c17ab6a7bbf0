"""A compressed full-text index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """A sequence of symbols stored bit by bit, with counts of any symbol up to any place."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels, self.bits = [], bits
        at = np.arange(1 << bits, dtype="i8") * 0
        names = np.arange(1 << bits, dtype="i8")
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1 == 1
            packed = np.zeros(len(ones) // 64 + 1, "u8")
            packed.view("u1")[:-(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.zeros(len(packed), "i8")
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            level = (packed, before, len(ones) - int(ones.sum()))
            self.levels.append(level)
            at = self._down(level, names >> bit & 1 == 1, at)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = at

    @staticmethod
    def _down(level: tuple, ones: np.ndarray, at: np.ndarray) -> np.ndarray:
        packed, before, zeros = level
        word = at >> 6
        below = packed[word] & ((np.uint64(1) << (at & 63).astype("u8")) - np.uint64(1))
        rank = before[word] + np.bitwise_count(below)
        return np.where(ones, zeros + rank, at - rank)

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        for bit, level in zip(reversed(range(self.bits)), self.levels):
            at = self._down(level, symbols >> bit & 1 == 1, at)
        return at - self.first[symbols]


class FMIndex:
    """Index over ``symbols``, for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n, size = len(symbols), int(symbols.max(initial=0)) + 1
        rank, reach = symbols.astype("i8"), 1
        order = np.argsort(rank)
        while reach < depth:
            after = np.zeros(n, "i8")
            after[:-reach] = rank[reach:] + 1 if n > reach else 0
            pairs = rank * (n + size + 2) + after
            order = np.argsort(pairs)
            rank = np.empty(n, "i8")
            rank[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0)
            reach *= 2
        self.order = order
        self.tree = WaveletTree(symbols[order - 1].astype("i8"), max(1, (size - 1).bit_length()))
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more symbol in front."""
        first = self.starts[symbols]
        return first + self.tree.count(symbols, low), first + self.tree.count(symbols, high)

    def match(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search backward from ``ends`` (the last symbols) for up to ``length`` symbols.

        The last symbols must occur in the index.  Returns the length of each match and its
        interval in the order of the index.
        """
        low, high = self.starts[text[ends]], self.starts[text[ends] + 1]
        found = np.ones(len(ends), "i8")
        going = np.arange(len(ends))
        for step in range(1, length):
            a, b = self.extend(text[ends[going] - step], low[going], high[going])
            more = b > a
            going, a, b = going[more], a[more], b[more]
            low[going], high[going], found[going] = a, b, step + 1
        return found, low, high
