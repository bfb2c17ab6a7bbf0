"""Record framing of raw corpus lines.

A shard is a sequence of lines ``(shard, line_no, line)``.  After stripping white
space, a line is

* ``blank``      -- nothing left;
* ``one_field``  -- no tab, so it is skipped (``junk``, ``TOKEN``);
* ``header``     -- first tab field exactly ``URL``: starts a new record whose url is
  the second field;
* ``entry``      -- any other line with two or more fields: ``tag`` = first field,
  ``term`` = second field (may be empty or hold spaces), later fields ignored.

Records are numbered per shard from 0 in line order (``doc_id``); a repeated URL gets a
new id.  Entries before a shard's first header belong to no record (NULL doc_id/url).

Attributing lines to their header is a running count and a running "last header" per
shard.  A plain window per shard would put a whole shard into one task, so the scan is
split into fixed blocks of ``block_lines`` lines: the window runs within a block, and a
small per-block table (one row per block) carries header counts and the last URL from
earlier blocks.  Work per task is then bounded by the block size whatever the shard size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.text import case_fold, is_upper_tag, strip_white_space

BLOCK_LINES = 1 << 18

BLANK, ONE_FIELD, HEADER, ENTRY = "blank", "one_field", "header", "entry"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``url`` (headers), ``tag`` and ``term`` (entries) to raw lines."""
    stripped = strip_white_space("line")
    parts = F.split(stripped, "\t")
    kind = (F.when(stripped == "", F.lit(BLANK))
            .when(F.size(parts) < 2, F.lit(ONE_FIELD))
            .when(F.get(parts, 0) == "URL", F.lit(HEADER))
            .otherwise(F.lit(ENTRY)))
    return (lines
            .withColumn("_parts", parts)
            .withColumn("kind", kind)
            .withColumn("url", F.when(F.col("kind") == HEADER, F.get("_parts", 1)))
            .withColumn("tag", F.when(F.col("kind") == ENTRY, F.get("_parts", 0)))
            .withColumn("term", F.when(F.col("kind") == ENTRY, F.get("_parts", 1)))
            .drop("_parts"))


def is_header() -> Column:
    return F.col("kind") == HEADER


def is_entry() -> Column:
    return F.col("kind") == ENTRY


def is_scanned_entry() -> Column:
    """Entries the keyword scans look at: tag non-empty and all upper case."""
    return is_entry() & is_upper_tag("tag")


def keyword_match(term: Column | str, keyword: str | Column) -> Column:
    """Whole-term equality ignoring case (equal folded forms)."""
    kw = F.lit(keyword) if isinstance(keyword, str) else keyword
    t = F.col(term) if isinstance(term, str) else term
    return (F.length(t) == F.length(kw)) & (case_fold(t) == case_fold(kw))


def attribute_to_headers(rows: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Give every row the ``doc_id`` and ``url`` of the latest header at or before it.

    ``rows`` holds headers and any other lines of interest, with columns ``shard``,
    ``line_no``, ``kind`` and ``url`` (set on headers).  The result adds ``doc_id``
    (headers before or at the row, minus one; NULL before the first header) and
    replaces ``url`` by the attributed one.  Only headers need to be present for the
    numbering to be exact; other lines may be any subset.
    """
    hdr = F.col("kind") == HEADER
    blocked = rows.withColumn("_block", F.expr(f"line_no div {int(block_lines)}"))
    in_block = (Window.partitionBy("shard", "_block").orderBy("line_no")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = blocked.select(
        "*",
        F.sum(hdr.cast("long")).over(in_block).alias("_in_n"),
        F.last(F.when(hdr, F.col("url")), ignorenulls=True).over(in_block).alias("_in_url"))
    # Per-block summary: header count and last header url come from a map-side partial
    # aggregate over the header rows only (one small row per block and task).  Blocks
    # without a header still need a row to inherit from earlier blocks, so the block
    # range of every shard (a hash aggregate of one number per shard and task) is
    # expanded into a dense list of blocks, which has a few rows per shard.
    header_blocks = blocked.where(hdr).groupBy("shard", "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("url", "line_no").alias("_last_url"))
    block_range = blocked.groupBy("shard").agg(F.max("_block").alias("_max_block"))
    all_blocks = block_range.select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_max_block"))).alias("_block"))
    per_block = all_blocks.join(header_blocks, ["shard", "_block"], "left") \
        .withColumn("_n", F.coalesce("_n", F.lit(0)))
    earlier = (Window.partitionBy("shard").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_block.select(
        "shard", "_block",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_n"),
        F.last("_last_url", ignorenulls=True).over(earlier).alias("_carry_url"))
    joined = scanned.join(carry, ["shard", "_block"], "inner")
    doc = F.col("_before_n") + F.col("_in_n") - 1
    return (joined
            .withColumn("doc_id", F.when(doc >= 0, doc))
            .withColumn("url", F.when(F.col("_in_n") > 0, F.col("_in_url"))
                        .otherwise(F.col("_carry_url")))
            .drop("_block", "_in_n", "_in_url", "_before_n", "_carry_url"))


def select_shards(lines: DataFrame, shards: Iterable[int | None] | None) -> DataFrame:
    """Keep only the listed shards (NULL list: all; empty list: none).

    The predicate is a plain ``IN`` on the ``shard`` column, so it reaches the Parquet
    scan (and prunes ``shard=`` partition folders of a partitioned table).
    """
    if shards is None:
        return lines
    wanted = sorted({int(s) for s in shards if s is not None})
    if not wanted:
        return lines.where(F.lit(False))
    return lines.where(F.col("shard").isin(wanted))


def number_documents(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per header: shard, doc_id (headers before it in the shard), url."""
    headers = classify_lines(lines).where(is_header()).select("shard", "line_no", "kind", "url")
    return attribute_to_headers(headers, block_lines).select("shard", "doc_id", "url")


def attribute_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per entry line with the doc_id and url of the latest header above it."""
    rows = classify_lines(lines).where(is_header() | is_entry()) \
        .select("shard", "line_no", "kind", "url", "tag", "term")
    return (attribute_to_headers(rows, block_lines)
            .where(is_entry())
            .select("shard", "line_no", "doc_id", "url", "tag", "term"))


def read_corpus(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Frame raw lines into records: shard, doc_id, url, entries[(tag, term)].

    Records without entries keep an empty list; the entries before a shard's first
    header form one row with NULL doc_id and url.  The entry list of a record is
    ordered by line and keeps repeats.
    """
    rows = classify_lines(lines).where(is_header() | is_entry()) \
        .select("shard", "line_no", "kind", "url", "tag", "term")
    attributed = attribute_to_headers(rows, block_lines)
    grouped = (attributed.groupBy("shard", "doc_id")
               .agg(F.max("url").alias("url"),
                    F.sort_array(F.collect_list(F.when(is_entry(), F.struct(
                        "line_no", "tag", "term")))).alias("_e")))
    return grouped.select(
        "shard", "doc_id", "url",
        F.transform("_e", lambda e: F.struct(e["tag"].alias("tag"), e["term"].alias("term")))
        .alias("entries"))


def term_occurrences(corpus: DataFrame, upper_tags_only: bool = False) -> DataFrame:
    """One row per entry of a record: shard, doc_id, url, pos, tag, term.

    ``pos`` counts all entries of the record from 0, also when only upper-case tags
    are kept.
    """
    occ = corpus.select("shard", "doc_id", "url",
                        F.posexplode("entries").alias("pos", "entry"))
    occ = occ.select("shard", "doc_id", "url", F.col("pos").cast("int").alias("pos"),
                     F.col("entry.tag").alias("tag"), F.col("entry.term").alias("term"))
    if upper_tags_only:
        occ = occ.where(is_upper_tag("tag"))
    return occ


def index_entries(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Entries the index takes: any tag, attributed to a record (doc_id not NULL)."""
    return attribute_lines(lines, block_lines).where(F.col("doc_id").isNotNull())


def repeated_urls(lines: DataFrame) -> DataFrame:
    """URLs heading two or more records anywhere: url, headers, shards."""
    headers = classify_lines(lines).where(is_header())
    return (headers.groupBy("url")
            .agg(F.count(F.lit(1)).alias("headers"),
                 F.countDistinct("shard").alias("shards"))
            .where(F.col("headers") >= 2))


def line_audit(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per shard, how many lines fall in each class the parsers distinguish.

    Class counts are one partial aggregate over the lines; entries before the first
    header come from the header attribution (entries without a record) and repeated
    urls from the headers, so only per-shard aggregates are joined with each other.
    """
    c = classify_lines(lines)
    counted = c.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == BLANK).alias("blank"),
        F.count_if(is_header()).alias("headers"),
        F.count_if(is_entry()).alias("entries"),
        F.count_if(is_scanned_entry()).alias("scanned"),
        F.count_if(F.col("kind") == ONE_FIELD).alias("one_field"),
        F.count_if(F.col("line").endswith("\r")).alias("carriage_return"))
    rows = c.where(is_header() | is_entry()).select("shard", "line_no", "kind", "url")
    before = (attribute_to_headers(rows, block_lines)
              .where(is_entry() & F.col("doc_id").isNull())
              .groupBy("shard").agg(F.count(F.lit(1)).alias("before_header")))
    # every header of a (shard, url) group but the first repeats an earlier url
    repeats = (c.where(is_header()).groupBy("shard", "url").count()
               .groupBy("shard").agg(F.sum(F.col("count") - 1).alias("repeated_urls")))
    return (counted.join(before, "shard", "left").join(repeats, "shard", "left")
            .select("shard", "lines", "blank", "headers", "entries", "scanned", "one_field",
                    F.coalesce("before_header", F.lit(0)).cast("long").alias("before_header"),
                    "carriage_return",
                    F.coalesce("repeated_urls", F.lit(0)).cast("long").alias("repeated_urls")))


def quarantine_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines parsers drop or treat differently: shard, line_no, line, reason.

    Reasons, first match wins: ``one_field`` (skipped), ``before_header`` (an entry
    with no record), ``tag_case`` (an entry whose tag is not all upper case: indexed
    but never scanned).  Entries are classified through the header attribution without
    their text; the text of the few quarantined entries is fetched back by their
    unique (shard, line_no).
    """
    c = classify_lines(lines)
    one_field = c.where(F.col("kind") == ONE_FIELD) \
        .select("shard", "line_no", "line", F.lit("one_field").alias("reason"))
    rows = c.where(is_header() | is_entry()).select("shard", "line_no", "kind", "url", "tag")
    reason = (F.when(F.col("doc_id").isNull(), F.lit("before_header"))
              .when(F.upper("tag") != F.col("tag"), F.lit("tag_case")))
    flagged = (attribute_to_headers(rows, block_lines).where(is_entry())
               .select("shard", "line_no", reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
    entries = lines.join(flagged, ["shard", "line_no"], "inner") \
        .select("shard", "line_no", "line", "reason")
    return one_field.unionByName(entries)
