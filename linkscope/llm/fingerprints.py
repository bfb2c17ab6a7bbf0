"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``GRAM`` words has a hash.  Of every ``WINDOW`` neighbouring hashes the
smallest is chosen, the rightmost where several are equal, and the chosen hashes with
their positions are the fingerprint.  Two texts that share a passage of at least
``GRAM + WINDOW - 1`` words therefore share a chosen hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.inputs import documents, id_and_text, stored

GRAM = 5
WINDOW = 8
POSITION_BITS = 30


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen hashes of a text as an array of longs, in text order.

    Each holds 33 bits of the hash above 30 bits that count positions down, so the smallest
    value in a window is the smallest hash at its rightmost place.  A text shorter than
    ``gram`` words has one hash, of all its words; one without words has none.
    """
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")

    def ranked(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) > 0,
                        F.sequence(F.lit(0), F.greatest(F.size(hashes) - gram, F.lit(0))))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(*[F.get(hashes, i + n) for n in range(gram)]), 31),
            POSITION_BITS).bitwiseOR((F.lit((1 << POSITION_BITS) - 1) - i).cast("long")))

    def lower_of(step: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step)))

    def smallest(values: Column) -> Column:
        reach, lows = 1, values
        while reach < window:
            step = min(reach, window - reach)
            lows = _let(lows, lower_of(step))
            reach += step
        full = F.greatest(F.size(values) - window + 1, F.lit(1))
        return F.array_distinct(F.slice(lows, F.lit(1), full))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), ranked), smallest)


def chosen_hashes(fingerprint: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda v: F.shiftrightunsigned(v, POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """Word positions of the chosen hashes, counted from 0."""
    last = (1 << POSITION_BITS) - 1
    return F.transform(fingerprint, lambda v: (F.lit(last) - v.bitwiseAND(F.lit(last))).cast("int"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: ``hash@position`` of each chosen hash."""
    last = (1 << POSITION_BITS) - 1
    return F.array_join(F.transform(fingerprint, lambda v: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(v, POSITION_BITS))), F.lit("@"),
        (F.lit(last) - v.bitwiseAND(F.lit(last))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, 0 to 1; two empty sets are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``fingerprint``; a null text is an empty one."""
    return id_and_text(docs, id_col, text_col).select("doc_id", winnow(F.col("text")).alias("fingerprint"))


def preceding(docs: DataFrame) -> DataFrame:
    """For every ``doc_id`` the one before it in ascending order and that text's length.

    The last document comes before the first.  Ids are ordered range by range; only one
    row per range is looked at together.
    """
    ids = stored(docs.select("doc_id", F.length("text").cast("long").alias("n_chars"))
                 .repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ids")
    own = F.struct("doc_id", "n_chars")
    ranges = ids.groupBy("range").agg(F.max(own).alias("last"))
    before = F.lag("last").over(Window.orderBy("range"))
    end = F.max("last").over(Window.partitionBy())
    ranges = ranges.select("range", F.coalesce(before, end).alias("last"))
    inside = F.lag(own).over(Window.partitionBy("range").orderBy("doc_id"))
    return (ids.join(F.broadcast(ranges), "range")
            .select("doc_id", "n_chars", F.coalesce(inside, F.col("last")).alias("before"))
            .select("doc_id", "n_chars", F.col("before.doc_id").alias("before_id"),
                    F.col("before.n_chars").alias("before_chars")))


def compare_with_edited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and its text with the second half overwritten.

    The last half of a text is replaced by the start of the next document.  The likeness of
    the fingerprints shows how they react to an edit and to an unrelated text.
    """
    docs = id_and_text(documents(spark, tables_dir))
    own = docs.join(preceding(docs), "doc_id").withColumn("fingerprint", winnow(F.col("text")))
    following = own.select(
        F.col("before_id").alias("doc_id"), F.col("fingerprint").alias("next_fingerprint"),
        F.substring("text", F.lit(1), F.floor(F.col("before_chars") / 2).cast("int")).alias("start"))
    kept = (F.col("n_chars") - F.floor(F.col("n_chars") / 2)).cast("int")
    edited = own.select("doc_id", "n_chars", "fingerprint",
                        F.substring("text", F.lit(1), kept).alias("kept")) \
        .join(following, "doc_id").withColumn("edited", F.concat("kept", "start")) \
        .withColumn("edited_fingerprint", winnow(F.col("edited"))) \
        .withColumn("hashes", chosen_hashes(F.col("fingerprint")))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), chosen_hashes(F.col("edited_fingerprint"))).alias("near_edited"),
        likeness(F.col("hashes"), chosen_hashes(F.col("next_fingerprint"))).alias("near_next"))
