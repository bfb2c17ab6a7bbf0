"""String expressions with the exact semantics of the text formats the engine reads.

* Corpus lines are stripped of leading and trailing white space: ASCII white space, the
  Unicode White_Space characters and the information separators U+001C..U+001F.
* Text edge, label, matrix and vector files are split on a single separator character,
  and trailing empty fields are dropped (so ``"1 2 "`` has two fields, ``"1  2"`` three).
* Integers are decimal 64-bit values with optional leading zeros and one sign; nothing
  else (no white space, no decimal point, no overflow) parses.
* Keyword matching ignores case by comparing folded forms, where folding replaces every
  UTF-16 unit by the lower case of its upper case using single-unit (simple) case
  mappings.  So ``ß`` folds to itself and never matches ``SS``, ``ẞ`` folds to ``ß``,
  and ``İ`` and ``ı`` both fold to ``i``.  No Unicode normalisation is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space stripped from both ends of a corpus line: ASCII controls TAB..CR, the
# information separators FS, GS, RS, US, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_FOLD_TABLE: tuple[str, str] | None = None


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE``)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def split_dropping_trailing(col: Column | str, sep: str) -> Column:
    """Split on a single literal character and drop trailing empty fields.

    An input made only of separators gives one empty field; callers only ever test the
    field count against 2 or 3, for which that is the same as no fields.
    """
    c = F.col(col) if isinstance(col, str) else col
    escaped = "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep
    return F.split(F.rtrim(c, F.lit(sep)), escaped)


def parse_long(col: Column | str) -> Column:
    """Parse a decimal 64-bit integer strictly; NULL for anything else (incl. overflow)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast("bigint"))


def parse_double(col: Column | str) -> Column:
    """Parse a floating point number as printed by ``java_double_string``; NULL if not.

    Text must be exactly the number: padding or control characters make it invalid.
    """
    c = F.col(col) if isinstance(col, str) else col
    clean = c == F.trim(c, F.lit(WHITE_SPACE))
    return F.when(clean & (F.length(c) > 0), c.try_cast("double"))


def java_double_string(col: Column | str) -> Column:
    """Print a double the way Java's ``Double.toString`` does (``1.0E-4``, ``0.5``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def significant(col: Column | str, digits: int) -> Column:
    """A double rounded to a number of significant digits (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string(f"%.{digits - 1}e", c).try_cast("double"))


def is_upper_tag(tag: Column | str) -> Column:
    """True when a tag is non-empty and equals its own upper-casing (TOKEN, 123)."""
    t = F.col(tag) if isinstance(tag, str) else tag
    return (F.length(t) > 0) & (F.upper(t) == t)


def case_fold_table(spark: SparkSession | None = None) -> tuple[str, str]:
    """Characters changed by simple case folding, and what each folds to.

    The table is derived from the JVM's own per-character case mappings
    (``Character.toLowerCase(Character.toUpperCase(c))`` for every BMP unit), in one
    small Spark job whose size is fixed (65,536 rows), and cached for the process.
    """
    global _FOLD_TABLE
    if _FOLD_TABLE is None:
        spark = spark or SparkSession.active()
        rows = (spark.range(0, 0x10000, numPartitions=4)
                .select(F.col("id").cast("int").alias("unit"))
                .where((F.col("unit") < 0xD800) | (F.col("unit") > 0xDFFF))
                .select("unit", F.expr(
                    "cast(java_method('java.lang.Character', 'toLowerCase', cast("
                    "java_method('java.lang.Character', 'toUpperCase', unit) as int)) as int)"
                ).alias("folded"))
                .where(F.col("unit") != F.col("folded"))
                .orderBy("unit")
                .collect())
        _FOLD_TABLE = ("".join(chr(r["unit"]) for r in rows),
                       "".join(chr(r["folded"]) for r in rows))
    return _FOLD_TABLE


def case_fold(col: Column | str, spark: SparkSession | None = None) -> Column:
    """Fold a string for case-insensitive equality (see the module notes)."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = case_fold_table(spark)
    return F.translate(c, src, dst)
