"""Removing lines that an earlier document, or an earlier place, already has.

Lines are compared word by word.  Two lines are alike when they are equal, or when one word
has been inserted, deleted or replaced and both are long enough.  The deletion
neighbourhood finds them: every line that may have a partner is written out as hashed keys,
whole and with each word left out.  Lines that are equal without the same word differ by a
replacement, a whole line that equals another without a word differs by an insertion.  Each
key keeps only its earliest line, so a key that very many lines share costs one row a task.
The words of both lines are then compared before a line is removed.

One edit leaves a half of a line as it was.  Only lines that share a half with another one
are written out, which loses no pair and spares most lines of running text.

The texts are stored in buckets by row, so that picking lines from them and removing lines
at the end moves only line numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.inputs import documents, id_and_text, slices, stored, stored_rows
from linkscope.llm.words import Words, mix

LEAST_WORDS = 10
SLICE = 1 << 18
STEP = np.uint64(0xD1342543DE82EF95)
BACK = np.uint64(pow(int(STEP), -1, 2**64))


class _Lines:
    """The lines with words of a batch: text, number, first word, words, and hashes of runs."""

    def __init__(self, column: pa.Array):
        words = Words.of(column)
        breaks = np.flatnonzero(words.data == 10)
        line = np.searchsorted(breaks, words.starts)
        text = words.text_of_word()
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        self.first = np.flatnonzero(new)
        self.count = np.diff(np.append(self.first, len(line)))
        self.text = text[self.first]
        begins = np.zeros(len(column), "i8")
        begins[1:] = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in column])[:-1]
        self.number = line[self.first] - np.searchsorted(breaks, begins)[self.text]
        self.hashes = words.hashes
        self.up = np.full(len(line) + 1, STEP, "u8")
        self.up[0] = 1
        self.up = np.multiply.accumulate(self.up)
        self.down = np.full(len(line) + 1, BACK, "u8")
        self.down[0] = 1
        self.down = np.multiply.accumulate(self.down)
        self.sums = np.zeros(len(line) + 1, "u8")
        np.cumsum(self.hashes * self.up[:-1], out=self.sums[1:])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``end``, wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def key(self) -> np.ndarray:
        return mix(self.run(self.first, self.first + self.count) + self.count.astype("u8"))

    def halves(self) -> list[np.ndarray]:
        """Keys of halves: an edited pair shares one for the longer line's number of words."""
        keys = []
        for longer in (self.count, self.count + 1):
            half, end = longer // 2, self.first + self.count
            for side, part in enumerate((self.run(self.first, self.first + half),
                                         self.run(end - (longer - half), end))):
                keys.append(mix(part + mix((longer * 2 + side).astype("u8"))))
        return keys


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=SLICE):
        lines = _Lines(batch.column("text"))
        halves = np.stack(lines.halves(), 1).view("i8").ravel() if len(lines.first) else np.empty(0, "i8")
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(lines.text)) for c in ("doc_id", "row")), pa.array(lines.number.astype("i4")),
             pa.array(lines.count.astype("i4")), pa.array(lines.key().view("i8")),
             pa.ListArray.from_arrays(pa.array(np.arange(len(lines.first) + 1, dtype="i4") * 4), pa.array(halves))],
            names=["doc_id", "row", "line", "words", "key", "halves"])


def _neighbourhood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All variants of the chosen lines: role 0 whole, 1 without any one word, 2 with its place."""
    for batch in slices(batches, limit=SLICE):
        lines = _Lines(batch.column("text"))
        chosen = [set(x) for x in batch.column("lines").to_pylist()]
        rows = []
        for i in (i for i, (t, n) in enumerate(zip(lines.text.tolist(), lines.number.tolist())) if n in chosen[t]):
            first, count = lines.first[i], lines.count[i]
            at = np.arange(first, first + count)
            left = lines.run(np.full(count, first), at)
            right = lines.run(at + 1, np.full(count, first + count))
            less = mix(left + right * lines.up[at - first] + np.uint64(count - 1))
            placed = mix(less + mix((at - first + 1).astype("u8")))
            whole = mix(lines.run(at[:1], at[-1:] + 1) + np.uint64(count))
            doc_id, row = (batch.column(c)[int(lines.text[i])].as_py() for c in ("doc_id", "row"))
            rows.append((doc_id, row, int(lines.number[i]), int(whole.view("i8")[0]),
                         np.unique(less).view("i8"), placed.view("i8"), lines.hashes[first:first + count].tobytes()))
        if rows:
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "row", "line", "key", "less", "placed", "hashes"])


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two word sequences are equal but for one inserted, deleted or replaced word."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = a == b[:len(a)]
    left = len(a) if same.all() else int(np.argmin(same))
    return bool((a[left + (len(a) == len(b)):] == b[left + 1:]).all())


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [one_edit_apart(*(np.frombuffer(x.as_buffer(), "u8") for x in pair))
                for pair in zip(batch.column("hashes"), batch.column("other_hashes"))]
        yield batch.select(["key"]).filter(pa.array(near, pa.bool_()))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            if gone:
                gone = set(gone)
                text = "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("n_lines"),
             pc.list_value_length(batch.column("gone")).cast("int64")],
            names=["doc_id", "text", "n_lines", "n_removed"])


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``row`` and ``line`` of every line with an earlier line like it.

    ``docs`` has ``doc_id``, ``row`` and ``text``.  Earlier means a smaller document id, then a
    smaller row, then a smaller line number.  Lines of fewer than
    ``least_words`` words must be equal.  Lines without words are never returned.
    """
    lines = stored(docs.mapInArrow(
        _lines, "doc_id long, row long, line int, words int, key long, halves array<long>"), "lines")
    at = F.struct("doc_id", "row", "line")
    firsts = stored(lines.groupBy("key").agg(F.min(at).alias("at"), F.max("words").alias("words")), "first-lines")
    long = lines.where(F.col("words") >= least_words - 1)
    shared = long.select("key", F.explode("halves").alias("half")).groupBy("half") \
        .agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b").select("half")
    partners = long.select("key", F.explode("halves").alias("half")).join(stored(shared, "halves"), "half") \
        .select("key").distinct()
    chosen = firsts.join(partners, "key").groupBy("at.row").agg(F.collect_list("at.line").alias("lines"))
    variants = stored(docs.join(chosen, "row").mapInArrow(
        _neighbourhood, "doc_id long, row long, line int, key long, less array<long>, placed array<long>, hashes binary"),
        "variants")
    own = F.struct("doc_id", "row", "line", "key")
    long_enough = F.octet_length("hashes") >= 8 * least_words
    placed = variants.where(long_enough).select(own.alias("own"), F.explode("placed").alias("variant"))
    less = variants.where(long_enough).select(own.alias("own"), F.explode("less").alias("variant"))
    whole = variants.select(own.alias("own"), F.col("key").alias("variant"))

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("variant").agg(F.min("own").alias("other"))

    pairs = placed.join(earliest(placed), "variant") \
        .unionByName(less.join(earliest(whole), "variant")) \
        .unionByName(whole.join(earliest(less), "variant")) \
        .where("other < own").groupBy(F.col("own.key").alias("key")).agg(F.min("other").alias("other"))
    words = variants.select("key", "hashes")
    near = pairs.select("key", F.col("other.key").alias("other_key")).join(words, "key") \
        .join(words.select(F.col("key").alias("other_key"), F.col("hashes").alias("other_hashes")), "other_key") \
        .mapInArrow(_verified, "key long").withColumn("near", F.lit(True))
    return lines.select(at.alias("own"), "key").join(firsts.select("key", "at"), "key") \
        .join(stored(near, "near-lines"), "key", "left") \
        .where(F.coalesce("near", F.lit(False)) | (F.col("own") != F.col("at"))) \
        .select("own.row", "own.line")


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: the ``text`` less its repeated lines, ``n_lines`` and ``n_removed``.

    Blank lines stay.  A null text counts as empty.  Every row is a document of its own: of
    rows with one id the first keeps its lines, and rows without an id come last.
    """
    docs = stored_rows(id_and_text(docs, id_col, text_col), "texts")
    last = F.lit(2**63 - 1)
    gone = stored(repeated_lines(docs.withColumn("doc_id", F.coalesce("doc_id", last)), least_words).groupBy("row")
                  .agg(F.collect_set("line").alias("gone")), "gone-lines")
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    return docs.join(gone, "row", "left").select(
        "doc_id", "text", n_lines.cast("long").alias("n_lines"),
        F.coalesce("gone", F.array().cast("array<int>")).alias("gone")) \
        .mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_removed long")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated lines from the whole documents table."""
    return remove_repeated_lines(documents(spark, tables_dir))
