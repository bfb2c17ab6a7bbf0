"""Token counts by greedy longest match, without building the pieces.

A word is cut from the left into the longest pieces that the vocabulary holds.  Words are
read as the bytes of their text, as the vocabulary is, and the last byte carries the mark of
a word's end.  A vocabulary with a piece for every byte therefore cuts every word.  The
vocabulary becomes a trie.  Where no edge goes on, a failure link leads to the node that
is reached after the pieces found so far are taken off, and the number of those pieces is
stored with the link.  One walk over a word's bytes therefore gives its count in
linear time.  Words repeat, so each worker remembers the counts of the words it has met.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkscope.llm.inputs import documents, id_and_text, slices, tokenizer_file
from linkscope.llm.token_ids import WRITTEN_BYTES, read_definition

REMEMBERED = 300_000
WORD_END = "</w>"


class LongestMatch(dict):
    """Word -> number of pieces; a word that cannot be cut counts as one unknown piece.

    ``vocabulary`` holds the pieces in byte characters (see
    :func:`linkscope.llm.token_ids.byte_characters`); those that end a word, and only those,
    carry ``word_end``.
    """

    def __init__(self, vocabulary: Iterable[str], word_end: str = WORD_END):
        super().__init__()
        self.word_end = word_end
        self.edges: list[dict[str, int]] = [{}]
        accepts = [False]
        for piece in vocabulary:
            end = piece.endswith(word_end) and piece != word_end
            node = 0
            for symbol in self._ended(piece[: -len(word_end)]) if end else piece:
                at = self.edges[node].get(symbol)
                if at is None:
                    at = self.edges[node][symbol] = len(self.edges)
                    self.edges.append({})
                    accepts.append(False)
                node = at
            accepts[node] = True
        self.link = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        self._set_links(accepts)

    def _ended(self, characters: str) -> list[str]:
        """The symbols of a word's end: the mark belongs to the last character."""
        return [*characters[:-1], characters[-1] + self.word_end]

    def _set_links(self, accepts: list[bool]) -> None:
        """Breadth first: a node's link follows from its parent's."""
        level = [0]
        while level:
            below = []
            for parent in level:
                for symbol, node in self.edges[parent].items():
                    below.append(node)
                    if accepts[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while at >= 0 and symbol not in self.edges[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.edges[at][symbol], count
            level = below

    def __missing__(self, word: str) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        node = count = 0
        written = word.encode().decode("latin-1").translate(WRITTEN_BYTES)
        for symbol in self._ended(written) if word else ():
            while symbol not in edges[node]:
                count += popped[node]
                node = link[node]
                if node < 0:
                    break
            if node < 0:
                break
            node = edges[node][symbol]
        while node > 0:
            count += popped[node]
            node = link[node]
        count = 1 if node < 0 else count
        if len(word) <= 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count


_AUTOMATA: dict[str, LongestMatch] = {}


def count_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_pieces``.

    Words stand between white space and are lower-cased, as the vocabulary is.  A null,
    empty or blank text has no words and no pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = definition.value
        if key not in _AUTOMATA:
            _AUTOMATA[key] = LongestMatch(json.loads(key)["model"]["vocab"])
        of = _AUTOMATA[key].__getitem__
        for batch in slices(batches):
            words = [t.lower().split() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(of, w)) for w in words], pa.int64())],
                names=["doc_id", "n_words", "n_pieces"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        counts, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Count the word pieces of every whole document."""
    return count_pieces(documents(spark, tables_dir), tokenizer or tokenizer_file("word_bpe_49k.json"))
