"""Phrases whose words stand together more often than their parts would by chance.

Frequent phrases are found in two passes.  The first one sums hashed word sequences in one
Misra-Gries summary per hash partition.  A full summary takes the same count off all its
entries and remembers how much it took in total, so an entry's true count is known within
that loss.  A summary with more entries than its mass divided by the threshold loses less
than the threshold, so every frequent sequence is still there.  There are as many partitions
as it takes for ``ENTRIES`` to be twice that number in each.  The second pass counts the
phrases that survived, exactly and by their text.

A phrase is only as frequent as the runs it is made of, so longer sequences are summed only
where their shorter runs survived.  The survivors travel as a bitmap of bounded size; a full
one lets more sequences through to be counted but loses none.

Counts are summed within each slice of the corpus before they are dealt out, so a word or
phrase that is everywhere is one row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.inputs import documents, slices, stored
from linkscope.llm.words import LOWER, SPACE, Words, mix

LONGEST = 5
THRESHOLD = 100
TOP = 2000
UNKNOWN = "und"
ENTRIES = 1 << 20
LEAST_PARTS = 256
LEAST_BITS, MOST_BITS = 15, 30
BITS_PER_KEY = 16
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(10, 14)]] = True
_PLACES = np.random.default_rng(31).integers(0, 2**64, 64, "u8") | np.uint64(1)


class Phrases:
    """Hashes of the word sequences of a batch that lie within one piece of text each."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = Words.of(batch.column("text"), LOWER, SPACE | PIECE_END)
        text = self.words.text_of_word()
        self.text = text
        ends = np.searchsorted(np.flatnonzero(PIECE_END[self.words.data]), self.words.starts)
        new = np.ones(len(text), bool)
        new[1:] = (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
        self.piece = np.cumsum(new)
        self.salt = batch.column("lang_key").to_numpy().view("u8")[text]

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every sequence of ``length`` words, and its first word."""
        n = max(0, len(self.piece) - length + 1)
        sums = self.salt[:n].copy()
        for at in range(length):
            sums += self.words.hashes[at:at + n] * _PLACES[at]
        first = np.flatnonzero(self.piece[:n] == self.piece[length - 1:][:n])
        return mix(sums[first]), first

    def hopeful(self, length: int, run: int, survivors: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of ``length`` words whose runs of ``run`` words all survived."""
        keys, first = self.keys(length)
        if survivors is None or run >= length:
            return keys, first
        runs, begins = self.keys(run)
        lost = np.ones(len(self.piece) + 1, "i8")
        lost[begins] = ~contains(survivors, runs)
        before = np.concatenate([[0], np.cumsum(lost)])
        keep = before[first + length - run + 1] == before[first]
        return keys[keep], first[keep]


def contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the leading bits of each key are marked in a bitmap of 2^n bits."""
    place = keys >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("u1") & 1).astype(bool)


class Summary:
    """A mergeable Misra-Gries summary of weighted 64-bit keys.

    It grows rather than lose a frequent key, should its mass be larger than planned.
    """

    def __init__(self, threshold: int, entries: int):
        self.threshold, self.entries = threshold, entries
        self.keys, self.counts, self.lost = np.empty(0, "u8"), np.empty(0, "i8"), 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        self.keys = keys[heads]
        self.counts = np.add.reduceat(counts[order], heads) if len(heads) else counts
        while len(self.keys) > self.entries:
            at = len(self.counts) - self.entries - 1
            taken = int(np.partition(self.counts, at)[at])
            if self.lost + taken >= self.threshold:
                self.entries *= 2
                continue
            kept = self.counts > taken
            self.keys, self.counts, self.lost = self.keys[kept], self.counts[kept] - taken, self.lost + taken

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        return self.keys[self.counts + self.lost >= self.threshold]


def _dealt(lengths: Sequence[int], run: int, bitmap, parts: int):
    """Distinct sequences of each slice with their counts, packed by leading bits."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            phrases = Phrases(batch)
            found = [phrases.hopeful(n, run, bitmap and bitmap.value)[0] for n in lengths]
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            leading = np.arange(parts, dtype="u8") << np.uint64(65 - parts.bit_length())
            bounds = np.searchsorted(keys, leading).tolist() + [len(keys)]
            counts = counts.astype("u4")
            packed = [(n, keys[a:b].tobytes(), counts[a:b].tobytes())
                      for n, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            if packed:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*packed), (pa.int32(), pa.binary(), pa.binary()))],
                    names=["part", "keys", "counts"])
    return rows


def _summed(threshold: int, entries: int):
    """One summary after the other; the rows of each hash partition come in a row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, Summary(threshold, entries)
        for batch in batches:
            parts = batch.column("part").to_numpy()
            heads = np.flatnonzero(np.diff(parts, prepend=-1))
            for at, end in zip(heads, [*heads[1:], len(parts)]):
                if parts[at] != part:
                    yield _keys(summary.frequent())
                    part, summary = parts[at], Summary(threshold, entries)
                keys, counts = (np.frombuffer(b"".join(batch.column(c)[at:end].to_pylist()), t)
                                for c, t in (("keys", "u8"), ("counts", "u4")))
                summary.merge(keys, counts.astype("i8"))
        yield _keys(summary.frequent())
    return rows


def _keys(keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view("i8"))], names=["key"])


def survivors(texts: DataFrame, n_words: int, lengths: Sequence[int], threshold: int, run: int = 0,
              bitmap=None) -> DataFrame:
    """``key`` of every sequence of these lengths that may occur ``threshold`` times.

    ``n_words`` is the number of all words, so no length has more sequences than that.
    """
    needed = 2 * n_words * len(lengths) / threshold / ENTRIES
    parts = max(LEAST_PARTS, 2 ** math.ceil(math.log2(max(1, needed))))
    return stored(texts.mapInArrow(_dealt(lengths, run, bitmap, parts), "part int, keys binary, counts binary")
                  .repartition("part").sortWithinPartitions("part")
                  .mapInArrow(_summed(threshold, ENTRIES), "key long"), "survivors")


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """Leading bits of all keys as a bitmap: about 16 bits a key, and 128 MB at most."""
    bits = min(MOST_BITS, max(LEAST_BITS, math.ceil(math.log2(BITS_PER_KEY * max(1, keys.count())))))
    place = F.shiftrightunsigned("key", 64 - bits) + 1  # bitmaps count from 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((2**bits // 2**15, 2**12), "u1")
    for row in parts.toLocalIterator():
        found[row.bucket - 1] = np.frombuffer(row.bits, "u1")
    return found.ravel()


def _counted(longest: int, bitmap):
    """Text and count of the surviving phrases of each slice."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            phrases, langs = Phrases(batch), batch.column("lang").to_pylist()
            data, starts, ends = LOWER[phrases.words.data].tobytes(), phrases.words.starts, phrases.words.ends
            for length in range(1, longest + 1):
                keys, first = phrases.keys(length)
                keep = contains(bitmap.value, keys)
                keys, at, counts = np.unique(keys[keep], return_index=True, return_counts=True)
                first = first[keep][at]
                texts = [b" ".join(data[a:b].split())
                         for a, b in zip(starts[first].tolist(), ends[first + length - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[n] for n in phrases.text[first].tolist()], pa.string()),
                     pa.array(np.full(len(keys), length, "i4")), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(counts)], names=["lang", "words", "phrase", "n"])
    return rows


def frequent_phrases(texts: DataFrame, n_words: int, longest: int = LONGEST,
                     threshold: int = THRESHOLD) -> DataFrame:
    """``lang``, ``words``, ``phrase``, ``f`` of all phrases that occur ``threshold`` times in a language.

    ``texts`` has the columns text, lang and lang_key, a hash of lang, and ``n_words`` words.
    """
    spark = texts.sparkSession
    found, bitmap, run = None, None, 0
    for lengths in ([1], [2], range(3, longest + 1)):
        if lengths:
            new = survivors(texts, n_words, lengths, threshold, run, bitmap)
            found = found.unionByName(new) if found else new
            bitmap, run = spark.sparkContext.broadcast(bitmap_of(new)), lengths[0]
    every = spark.sparkContext.broadcast(bitmap_of(found))
    return texts.mapInArrow(_counted(longest, every), "lang string, words int, phrase string, n long") \
        .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= threshold)


def score_phrases(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its lowest-scoring cut: ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases that are always part of the same longer one are left out.
    """
    part = F.split("phrase", " ")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    phrases = frequent.where("words > 1").withColumnRenamed("f", "a")
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .withColumn("first", F.array_join(F.slice(part, F.lit(1), F.col("cut")), " ")) \
        .withColumn("rest", F.array_join(F.slice(part, F.col("cut") + 1, F.col("words")), " "))
    scored = cut.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]) \
        .join(frequent.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]) \
        .join(totals, "lang") \
        .withColumn("above", F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("n")) \
        .withColumn("below", whole("l") * whole("r")).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r", "n")).alias("best"))
    # Of all longer phrases around one, those with one more word are the most frequent.
    longer = phrases.where("words > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(part, F.lit(1), F.col("words") - 1), " "),
        F.array_join(F.slice(part, F.lit(2), F.col("words") - 1), " "))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return lowest.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a") \
        .select("lang", "phrase", "a", "best.l", "best.r", "best.n", "best.score")


def collocations(docs: DataFrame, longest: int = LONGEST, threshold: int = THRESHOLD, top: int = TOP,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, ``n`` the
    number of words in the language.  A null language counts as ``und``, a null text as
    empty; repeated rows count each time; an empty table gives no rows.
    """
    lang = F.coalesce(docs[lang_col], F.lit(UNKNOWN))
    texts = docs.where(docs[text_col].isNotNull()).select(
        docs[text_col].alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D.,;:!?]+"))
    totals = stored(texts.groupBy("lang").agg(F.sum(words).alias("n")), "language-words")
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = stored(frequent_phrases(texts, n_words, longest, threshold), "frequent-phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return score_phrases(frequent, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to five words in every language of the documents table."""
    return collocations(documents(spark, tables_dir))
