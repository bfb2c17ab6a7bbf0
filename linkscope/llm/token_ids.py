"""Token ids of whole texts, as the tokenizers library gives them, at corpus speed.

Running text repeats its words, so a text is cut at places where the tokenizer is sure to
start afresh, and the ids of each stretch are remembered.  Two kinds of tokenizer files
are supported:

* ``drops_space``: white space is dropped before splitting, so every space and line end
  is such a place;
* byte-level: a space joins the word after it.  A place before a space is safe unless the
  space stands inside or at the end of a longer run of white space; texts with such runs
  are encoded whole.

Stretches longer than ``LEAF`` characters go through :func:`encode_long`.
"""

from __future__ import annotations

import os
import re
from array import array
from weakref import WeakKeyDictionary

import numpy as np
from pyspark import Broadcast
from tokenizers import Tokenizer

LEAF = 8192
REMEMBERED = 150_000
REMEMBERED_WORDS = 600_000
INNER_SPACE = re.compile(r"\s (?!\S)")
PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes follow in order
    from U+0100.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(others)}


WRITTEN_BYTES = byte_characters()


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of stretches."""

    def __init__(self, definition: str, drops_space: bool):
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        self.drops_space = drops_space
        self.remembered = REMEMBERED_WORDS if drops_space else REMEMBERED
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.drops_space:
            return self._joined([t.replace("\n", " ").split(" ") for t in texts], "")
        whole = [bool(INNER_SPACE.search(t)) for t in texts]
        parts = [[t] if w else t.split(" ") for t, w in zip(texts, whole)]
        first = self._encode_new([p[0] for p in parts])
        rest = self._joined([p[1:] for p in parts], " ")
        return [a + b for a, b in zip(first, rest)]

    def _joined(self, parts: list[list[str]], before: str) -> list[bytes]:
        """Ids of each list of stretches, every stretch preceded by ``before``."""
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        new = set().union(*parts).difference(self.known)
        again = new & self.older.keys()
        self.known.update((p, self.older[p]) for p in again)
        new = list(new - again)
        self.known.update(zip(new, self._encode_new([before + p for p in new])))
        ids = [b"".join(map(self.known.__getitem__, p)) for p in parts]
        for p in new:
            if len(p) > 100:
                del self.known[p]
        return ids

    def _encode_new(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that are not remembered; plain words skip the splitter."""
        found = [self._letter_ids(t) if self.drops_space and t.isascii() and t.isalpha()
                 else self._word_ids(m) if (m := PLAIN_WORD.fullmatch(t)) else None for t in texts]
        others = [t for t, ids in zip(texts, found) if ids is None and len(t) <= LEAF]
        done = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [ids if ids is not None
                else array("I", next(done).ids if len(t) <= LEAF else encode_long(self.tokenizer, t)).tobytes()
                for t, ids in zip(texts, found)]

    def _letter_ids(self, word: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(word.lower())]).tobytes()

    def _word_ids(self, match: re.Match) -> bytes:
        word, end = match.groups()
        if self.drops_space:
            word = word.lower()
            if end:
                return (self.known.get(word) or self._piece_ids(word)) + self._piece_ids(end)
            return self._piece_ids(word)
        return self._piece_ids(word) + (self._piece_ids(end) if end else b"")

    def _piece_ids(self, word: str) -> bytes:
        """Ids of one word, with every byte written as the vocabulary writes it."""
        if not word.isascii() or word[0] == " ":
            word = word.encode().decode("latin-1").translate(WRITTEN_BYTES)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()


def encode_long(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """Ids of a long text by tree concatenation.

    The text is halved until the pieces are short, the pieces are encoded together, and
    neighbours are joined pair by pair: a window around the join is encoded again and
    grows until its first and last tokens are those that each side already had.
    """
    cuts = [0, len(text)]
    while max(b - a for a, b in zip(cuts, cuts[1:])) > leaf:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    spans = list(zip(cuts, cuts[1:]))
    leaves = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    pieces = [_Piece.of(e, a, b) for e, (a, b) in zip(leaves, spans)]
    while len(pieces) > 1:
        joined = [_join(tokenizer, text, a, b) for a, b in zip(pieces[::2], pieces[1::2])]
        pieces = joined + ([pieces[-1]] if len(pieces) % 2 else [])
    return pieces[0].ids.tolist()


class _Piece:
    """Ids of ``text[begin:finish]``, the characters each covers, and whether it heads a word."""

    def __init__(self, ids, starts, ends, heads, begin, finish):
        self.ids, self.starts, self.ends, self.heads = ids, starts, ends, heads
        self.begin, self.finish = begin, finish

    @classmethod
    def of(cls, encoding, begin: int, finish: int) -> _Piece:
        spans = np.array(encoding.offsets, "i8").reshape(-1, 2) + begin
        words = np.array([-1 if w is None else w for w in encoding.word_ids], "i8")
        heads = np.ones(len(words), bool)
        heads[1:] = (words[1:] != words[:-1]) | (words[1:] < 0)
        return cls(np.array(encoding.ids, "i8"), spans[:, 0], spans[:, 1], heads, begin, finish)

    def clean(self, i: int) -> bool:
        """Whether token ``i`` starts on a character of its own."""
        return i == 0 or i == len(self.ids) or self.starts[i] >= self.ends[i - 1]


def _same(a: _Piece, i: int, b: _Piece, j: int) -> bool:
    return a.ids[i] == b.ids[j] and a.starts[i] == b.starts[j] and a.ends[i] == b.ends[j] \
        and a.heads[i] == b.heads[j]


def _join(tokenizer: Tokenizer, text: str, left: _Piece, right: _Piece, reach: int = 16) -> _Piece:
    """Join two neighbouring pieces exactly.

    The window starts at a word start of the left side where one is in reach, and it must
    agree with the left side's first word and with the right side from a word start on.
    Inside a single very long word it must agree on whole tokens at both ends, which is
    enough because a byte-pair encoding is right as soon as all neighbours fit.
    """
    while True:
        i, j = max(0, len(left.ids) - reach), min(len(right.ids), reach)
        heads = np.flatnonzero(left.heads[: i + 1])
        if len(heads) and i - heads[-1] <= reach:
            i = int(heads[-1])
        while not left.clean(i):
            i -= 1
        while not right.clean(j):
            j += 1
        start = left.starts[i] if i else left.begin
        end = right.ends[j - 1] if j < len(right.ids) else right.finish
        window = _Piece.of(tokenizer.encode(text[start:end], add_special_tokens=False), start, end)
        if i and len(window.ids):
            window.heads[0] = left.heads[i]
        left_ok = i == 0 or _agree_left(left, i, window)
        last = _agree_right(right, j, window)
        if left_ok and (last is not None or j == len(right.ids)):
            k, r = last if last is not None else (len(window.ids), j)
            return _Piece(*(np.concatenate([getattr(left, n)[:i], getattr(window, n)[:k],
                                            getattr(right, n)[r:]])
                            for n in ("ids", "starts", "ends", "heads")), left.begin, right.finish)
        reach *= 2


def _agree_left(left: _Piece, i: int, window: _Piece, tokens: int = 4) -> bool:
    have = min(tokens, len(left.ids) - i, len(window.ids))
    return have == tokens and all(_same(left, i + n, window, n) for n in range(have))


def _agree_right(right: _Piece, j: int, window: _Piece, tokens: int = 4) -> tuple[int, int] | None:
    """Where the window can hand over to the right side: (window index, right index)."""
    place = {int(s): n for n, s in enumerate(right.starts[:j])}
    run = 0
    for k in range(len(window.ids) - 1, -1, -1):
        r = place.get(int(window.starts[k]))
        run = run + 1 if r is not None and _same(right, r, window, k) else 0
        if run >= tokens:
            return k, r
    return None


_ENCODERS: WeakKeyDictionary[Broadcast, TextEncoder] = WeakKeyDictionary()


def encoder(definition: Broadcast, drops_space: bool) -> TextEncoder:
    """The worker's encoder for a tokenizer; what it remembers serves all tasks of a query.

    Spark takes the definition from a worker that goes on to other work.  The encoder goes with
    it, so that the memory is free for the next step.
    """
    if definition not in _ENCODERS:
        _ENCODERS[definition] = TextEncoder(definition.value, drops_space)
    return _ENCODERS[definition]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
