"""Language identification of texts that may mix several languages.

A text's three-byte grams are taken as drawn from a mixture of languages.  Expectation
maximisation estimates the share of each language; sets of one, two and more languages are
compared by their likelihood less a penalty for every further language, until not even the
best mixture of all languages could make up for the next penalty.  The language with the largest share of the chosen set is the text's language, its share the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.inputs import documents, id_and_text, slices
from linkscope.llm.words import text_bytes

GRAM_BITS = 16
UNKNOWN = "und"
ROUNDS = 12
PENALTY = 8.0
COUNTED_BYTES = 1 << 20
FITTED_BYTES = 1 << 19
LETTERS = np.full(256, 32, "u1")
LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
LETTERS[65:91] = range(97, 123)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def gram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, gram, count) of all texts: letters in lower case, everything else one blank."""
    data, bounds = text_bytes(column)
    data = LETTERS[data].astype("u4")
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(data) < 3:
        return np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
    keep = (text[:-2] == text[2:]) & ((data[:-2] != 32) | (data[1:-1] != 32))
    keys, counts = np.unique(text[:-2][keep] << GRAM_BITS | grams[keep], return_counts=True)
    return keys >> GRAM_BITS, keys & ((1 << GRAM_BITS) - 1), counts.astype("f8")


def learn_languages(docs: DataFrame, texts_per_language: int = 2000, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Gram probabilities of every labelled language, from about so many texts of each.

    The texts are chosen by a hash of their id.  Rows without a text or label teach nothing.
    What comes back to the driver is bounded by languages times grams.
    """
    labelled = docs.where(docs[text_col].isNotNull() & docs[lang_col].isNotNull()).select(
        docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    totals = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return [], np.empty((1 << GRAM_BITS, 0))
    languages = sorted(totals)
    part = F.create_map(*[F.lit(x) for k in languages for x in (k, texts_per_language / totals[k])])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < part[F.col("lang")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=COUNTED_BYTES):
            text, gram, count = gram_counts(batch.column("text"))
            lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            sums = np.bincount(lang[text] << GRAM_BITS | gram, count, len(languages) << GRAM_BITS)
            found = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], names=["key", "n"])

    rows = sample.select("text", "lang").mapInArrow(counted, "key long, n double") \
        .groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(len(languages) << GRAM_BITS, 0.5)
    table[rows["key"].to_numpy()] += rows["n"].to_numpy()
    table = table.reshape(len(languages), -1).T
    return languages, table / table.sum(0)


def _fit(text: np.ndarray, count: np.ndarray, odds: np.ndarray,
         shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares after some rounds, their log likelihood, and a bound that no shares exceed."""
    firsts = np.searchsorted(text, np.arange(len(shares)))
    filled = np.flatnonzero(np.diff(np.append(firsts, len(text))))
    firsts = firsts[filled]
    total = np.add.reduceat(count, firsts)
    for _ in range(ROUNDS):
        drawn = odds * shares[text]
        drawn *= (count / drawn.sum(1))[:, None]
        shares = np.zeros(shares.shape)
        shares[filled] = np.add.reduceat(drawn, firsts) / total[:, None]
    likely = (odds * shares[text]).sum(1)
    fitted, bound = np.zeros((2, len(shares)))
    fitted[filled] = np.add.reduceat(count * np.log(likely), firsts)
    # The log likelihood is concave, so it stays below its tangent plane.
    slope = np.add.reduceat(odds * (count / likely)[:, None], firsts)
    bound[filled] = fitted[filled] + slope.max(1) - total
    return shares, fitted, bound


def mixture(text: np.ndarray, count: np.ndarray, odds: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language in each text, and the penalised log likelihood of the set.

    ``odds`` has a row per (text, gram) with the gram's probability in each language.
    """
    languages = odds.shape[1]
    penalty = PENALTY * np.log1p(np.bincount(text, count, texts))
    whole, _, bound = _fit(text, count, odds, np.full((texts, languages), 1 / languages))
    order = np.argsort(-whole, 1, "stable")
    best, value = np.zeros((texts, languages)), np.full(texts, -np.inf)
    left = np.unique(text)
    value[np.bincount(text, minlength=texts) == 0] = 0
    for size in range(1, languages + 1):
        going = bound[left] - penalty[left] * (size - 1) > value[left]
        if not going.all():
            rows = going[np.searchsorted(left, text)]
            text, count, odds, left = text[rows], count[rows], odds[rows], left[going]
        if not len(left):
            break
        start = np.zeros((len(left), languages))
        np.put_along_axis(start, order[left, :size], 1 / size, 1)
        shares, fitted, _ = _fit(np.searchsorted(left, text), count, odds, start)
        fitted -= penalty[left] * (size - 1)
        better = fitted > value[left]
        best[left[better]], value[left[better]] = shares[better], fitted[better]
    return best, value


def _predicted(batches: Iterator[pa.RecordBatch], languages: list[str], table: np.ndarray,
               keep: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The rows of ``identify``.  Fitting takes about forty times the bytes of a slice."""
    for batch in slices(batches, limit=FITTED_BYTES):
        column = batch.column("text")
        text, gram, count = gram_counts(column)
        shares = np.zeros((len(column), len(languages)))
        if languages and len(text):
            shares, _ = mixture(text, count, table[gram], len(column))
        rows = []
        for own, value in zip(shares, column):
            if not languages or not any(map(str.isalpha, value.as_py())):
                rows.append((UNKNOWN, 0.0, []))
            elif not own.any():  # too short for a gram
                rows.append((languages[0], 0.0, []))
            else:
                found = [languages[i] for i in np.argsort(-own, kind="stable") if own[i] > 0.01]
                rows.append((found[0], min(1.0, float(own.max())), found))
        names = ("lang_pred", "score", "languages")
        types = (pa.string(), pa.float64(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types)),
             *map(batch.column, keep)], names=["doc_id", *names, *keep])


def identify(docs: DataFrame, languages: list[str], table: np.ndarray, id_col: str = "doc_id",
             text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its main language, that language's share, and all languages found.

    ``keep`` names columns of ``docs`` that are returned as well; a null ``text`` comes back empty.

    A text without any letter, an empty or null text, and every text when no language was
    learned, is ``und`` with score 0.  Equal shares go to the language that sorts first.
    """
    model = docs.sparkSession.sparkContext.broadcast(table)
    keep = [c for c in keep if c != "doc_id"]
    rows = id_and_text(docs, id_col, text_col, [c for c in keep if c != "text"])
    kept = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)

    return rows.mapInArrow(
        lambda batches: _predicted(batches, languages, model.value, keep),
        "doc_id long, lang_pred string, score double, languages array<string>" + kept)


def document_languages(spark: SparkSession, tables_dir: str, texts_per_language: int = 2000) -> DataFrame:
    """Learn from three quarters of the labelled documents and identify all of them."""
    docs = documents(spark, tables_dir)
    languages, table = learn_languages(docs.where(~held_out(docs["doc_id"])), texts_per_language)
    return identify(docs, languages, table).withColumn("held_out", held_out(F.col("doc_id")))
