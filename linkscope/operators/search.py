"""Keyword scans over raw corpus lines.

Both scans look only at *scanned* entries (tag non-empty and all upper case) and match
a whole term against the keyword ignoring case.  They return one row per matching
occurrence: repeated lines and repeated URLs are kept, and entries before a shard's
first header are matched with a NULL url.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.text import case_fold, is_upper_tag
from linkscope.operators.corpus import (
    BLOCK_LINES,
    attribute_to_headers,
    classify_lines,
    is_header,
    is_scanned_entry,
    keyword_match,
)


def matching_entries(lines: DataFrame, keyword: str) -> DataFrame:
    """Scanned entries whose term equals ``keyword`` ignoring case (no url yet)."""
    return classify_lines(lines).where(is_scanned_entry() & keyword_match("term", keyword))


def keyword_hits(lines: DataFrame, keyword: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Matching entries with their record's url: shard, line_no, doc_id, url, term.

    Only the matches and the headers go through the header attribution, so the work
    after the scan is proportional to the number of records, not of entries.
    """
    c = classify_lines(lines)
    rows = c.where(is_header() | (is_scanned_entry() & keyword_match("term", keyword)))
    attributed = attribute_to_headers(rows.select("shard", "line_no", "kind", "url", "term"),
                                      block_lines)
    return attributed.where(~is_header()).select("shard", "line_no", "doc_id", "url", "term")


def record_hits(corpus: DataFrame, keyword: str) -> DataFrame:
    """Matching entries of framed records with their url: shard, doc_id, url, term."""
    entry = F.col("entry")
    return corpus.select("shard", "doc_id", "url", F.explode("entries").alias("entry")) \
        .select("shard", "doc_id", "url", entry["tag"].alias("tag"), entry["term"].alias("term")) \
        .where(is_upper_tag("tag") & keyword_match("term", keyword)).drop("tag")


def keyword_search(lines: DataFrame, keyword: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """URL of every matching occurrence, sorted by url (code points, NULL first)."""
    return keyword_hits(lines, keyword, block_lines).select("url") \
        .orderBy(F.col("url").asc_nulls_first())


def keyword_count(lines: DataFrame, keyword: str) -> DataFrame:
    """Matching occurrences per original spelling: term, n.  No hit gives no rows.

    No record framing is needed, so this is a single scan with a partial aggregate.
    """
    return matching_entries(lines, keyword).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("n"))


def case_variant_counts(lines: DataFrame) -> DataFrame:
    """Spelling counts for every case-insensitive group with two or more spellings.

    Columns: folded, term, n.  Counting is a partial aggregate per term; the group
    test then runs over one row per distinct term.
    """
    per_term = (classify_lines(lines).where(is_scanned_entry())
                .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("folded", case_fold("term")))
    spellings = Window.partitionBy("folded")
    return (per_term.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
            .where(F.col("_spellings") >= 2)
            .select("folded", "term", "n"))
