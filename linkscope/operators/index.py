"""The per-shard inverted index: exact term -> (doc_id, tf) postings, and lookups.

Postings are stored flat, one row per (shard, term, doc_id) with the number of entries
``tf``.  A frequent term is then spread over many rows and tasks instead of one huge
list; the nested form (one list per term) is built only on request.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.operators.corpus import (
    BLOCK_LINES,
    attribute_to_headers,
    classify_lines,
    is_entry,
    is_header,
    number_documents,
)
from linkscope.operators.joins import broadcast_if_small


def index_rows(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Headers and entries of raw lines with their record: shard, line_no, kind, doc_id,
    url, term.  Both the postings and the url lists are derived from it."""
    rows = (classify_lines(lines).where(is_header() | is_entry())
            .select("shard", "line_no", "kind", "url", "term"))
    return attribute_to_headers(rows, block_lines)


def postings_of(attributed: DataFrame) -> DataFrame:
    """Postings (shard, term, doc_id, tf) of attributed index rows."""
    return (attributed.where(is_entry() & F.col("doc_id").isNotNull())
            .groupBy("shard", "term", "doc_id")
            .agg(F.count(F.lit(1)).alias("tf")))


def urls_of(attributed: DataFrame) -> DataFrame:
    """Url lists (shard, doc_id, url) of attributed index rows."""
    return attributed.where(is_header()).select("shard", "doc_id", "url")


def build_postings(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Postings of raw corpus lines: shard, term, doc_id, tf.

    Every entry attributed to a record counts, whatever its tag; terms are exact (case,
    inner spaces and Unicode form matter; the empty term is a term).
    """
    return postings_of(index_rows(lines, block_lines))


def document_urls(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The url list of every shard: shard, doc_id, url (records without entries too)."""
    return number_documents(lines, block_lines)


def nest_postings(postings: DataFrame) -> DataFrame:
    """Nested index: shard, term, doc_ids (ascending, one element per occurrence)."""
    return (postings.groupBy("shard", "term")
            .agg(F.sort_array(F.flatten(F.collect_list(
                F.array_repeat(F.col("doc_id"), F.col("tf").cast("int"))))).alias("doc_ids")))


def expand_tf(postings: DataFrame, *cols: str) -> DataFrame:
    """Repeat each posting ``tf`` times (one row per occurrence)."""
    return postings.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("tf").cast("int")))
                           .alias("_occ")).drop("_occ")


def term_hits(postings: DataFrame, keyword: str | None,
              shards: Iterable[int | None] | None = None) -> DataFrame:
    """Postings whose term equals ``keyword`` exactly (pushed down to the scan)."""
    if keyword is None:
        return postings.where(F.lit(False))
    hits = postings.where(F.col("term") == F.lit(keyword))
    if shards is not None:
        wanted = sorted({int(s) for s in shards if s is not None})
        hits = hits.where(F.col("shard").isin(wanted)) if wanted else hits.where(F.lit(False))
    return hits


def lookup_postings(postings: DataFrame, keyword: str | None,
                    shards: Iterable[int | None] | None = None) -> DataFrame:
    """One row (shard, doc_id) per occurrence of an exact keyword."""
    return expand_tf(term_hits(postings, keyword, shards), "shard", "doc_id")


def request_positions(spark: SparkSession, shards: Sequence[int | None]) -> DataFrame:
    """The caller's shard list as rows (request_pos, shard), positions from 0.

    Its size is that of the argument list, so joins against it broadcast it.
    """
    schema = T.StructType([T.StructField("request_pos", T.IntegerType()),
                           T.StructField("shard", T.IntegerType())])
    return spark.createDataFrame([(i, None if s is None else int(s))
                                  for i, s in enumerate(shards)], schema)


def all_shard_positions(urls: DataFrame) -> DataFrame:
    """Every shard of an index in ascending order, as (request_pos, shard)."""
    order = Window.orderBy("shard")
    return (urls.select("shard").distinct()
            .select((F.row_number().over(order) - 1).cast("int").alias("request_pos"), "shard"))


def indexed_search(postings: DataFrame, urls: DataFrame, keyword: str | None,
                   shards: Sequence[int | None] | None = None,
                   all_shards: DataFrame | None = None) -> DataFrame:
    """Resolve an exact keyword to urls, shard by shard in the caller's order.

    One row per occurrence: request_pos, shard, doc_id, url; a shard listed twice
    answers twice.  Sorted by request_pos, then doc_id.  ``shards=None`` searches every
    shard of ``all_shards`` (a ``shard`` column; default: the index's shards) in
    ascending order.
    """
    spark = postings.sparkSession
    if shards is None:
        # one row per shard: broadcast when its size allows, so hits of a frequent
        # keyword are never shuffled by shard
        requested = broadcast_if_small(
            all_shard_positions(all_shards if all_shards is not None else urls))
        hits = term_hits(postings, keyword)
    else:
        requested = F.broadcast(request_positions(spark, shards))
        hits = term_hits(postings, keyword, shards)
    resolved = hits.join(urls, ["shard", "doc_id"], "inner")
    answered = requested.join(resolved, "shard", "inner")
    return (expand_tf(answered, "request_pos", "shard", "doc_id", "url")
            .orderBy("request_pos", "doc_id"))


def shards_without_match(postings: DataFrame, keyword: str | None,
                         shards: Sequence[int | None]) -> DataFrame:
    """Each list entry whose shard has no posting of the exact keyword: shard."""
    spark = postings.sparkSession
    requested = request_positions(spark, shards).where(F.col("shard").isNotNull())
    found = term_hits(postings, keyword, shards).select("shard").distinct()
    return requested.join(found, "shard", "left_anti").select("shard")


def shard_statistics(postings: DataFrame, urls: DataFrame) -> DataFrame:
    """Per shard with a header: documents, empty_documents, terms, postings,
    occurrences, max_tf."""
    per_doc = postings.groupBy("shard", "doc_id").agg(F.count(F.lit(1)).alias("_p"))
    docs = (urls.join(per_doc, ["shard", "doc_id"], "left")
            .groupBy("shard")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(F.col("_p").isNull()).alias("empty_documents")))
    terms = (postings.groupBy("shard", "term").agg(F.sum("tf").alias("_occ"),
                                                   F.count(F.lit(1)).alias("_rows"),
                                                   F.max("tf").alias("_max"))
             .groupBy("shard")
             .agg(F.count(F.lit(1)).alias("terms"), F.sum("_rows").alias("postings"),
                  F.sum("_occ").alias("occurrences"), F.max("_max").alias("max_tf")))
    return (docs.join(terms, "shard", "left")
            .select("shard", "documents", "empty_documents",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("terms", "postings", "occurrences", "max_tf")]))


def term_statistics(postings: DataFrame) -> DataFrame:
    """Per exact term: occurrences, documents and shards across the corpus."""
    per_shard = postings.groupBy("term", "shard").agg(F.sum("tf").alias("_occ"),
                                                      F.count(F.lit(1)).alias("_docs"))
    return per_shard.groupBy("term").agg(F.sum("_occ").alias("occurrences"),
                                         F.sum("_docs").alias("documents"),
                                         F.count(F.lit(1)).alias("shards"))


def top_terms_per_shard(postings: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent exact terms per shard, ties at the cut kept: shard, term,
    occurrences, rank (1 + terms of the shard with more occurrences)."""
    per_term = postings.groupBy("shard", "term").agg(F.sum("tf").alias("occurrences"))
    # Occurrences are a partial aggregate, so a shard's window input is its distinct
    # terms, not its entries; the rank filter becomes a group limit inside the window,
    # so only the top rows of each shard are kept while ranking.
    order = Window.partitionBy("shard").orderBy(F.col("occurrences").desc())
    ranked = per_term.withColumn("rank", F.rank().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("shard", "term", "occurrences", "rank")
