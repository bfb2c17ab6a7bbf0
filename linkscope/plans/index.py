"""Index jobs: build, store, refresh, load and probe the per-shard inverted index."""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.plans import corpus as corpus_sql
from linkscope.operators import index as ops
from linkscope.session import lasting_dir, table_path, work_dir
from linkscope.sources import index_store, index_sync, tables
from linkscope.sources.stage import materialize

DEFAULT_KEYWORD = "colydensul"


def default_index_dir(spark: SparkSession, tables_dir: str) -> str:
    """The lasting index location of a table folder, on shared storage.

    Searches over the same corpus reuse it, in later sessions too.
    """
    key = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:16]
    return lasting_dir(spark, f"index-{key}")


def _index_all(spark: SparkSession, tables_dir: str, index_dir: str | None,
               shards: Sequence[int | None] | None = None) -> str:
    """Make sure the index of the given shards (all when None) is that of the table; return its folder.

    The corpus is read only when its files have changed since the index was last used.
    """
    index_dir = index_dir or default_index_dir(spark, tables_dir)
    index_sync.sync_with_table(tables.corpus_lines(spark, tables_dir), table_path(tables_dir, "corpus_lines"),
                               index_dir, shards)
    return index_dir


def index_corpus(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Build and store the index of every shard; return the stored postings.

    The url lists are stored beside them (``load_index`` side output).
    """
    index_dir = index_dir or work_dir(spark, "index")
    index_store.save_index(tables.corpus_lines(spark, tables_dir), index_dir)
    return index_store.load_postings(spark, index_dir)


def build_index_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested index: shard, term, doc_ids (ascending, one element per occurrence)."""
    return ops.nest_postings(ops.build_postings(tables.corpus_lines(spark, tables_dir)))


def save_index(spark: SparkSession, tables_dir: str, shards: Sequence[int] | None = None,
               index_dir: str | None = None) -> DataFrame:
    """Store the index of the listed shards; one row per written shard with its counts."""
    index_dir = index_dir or work_dir(spark, "index")
    return index_store.save_index(tables.corpus_lines(spark, tables_dir), index_dir, shards)


def load_index(spark: SparkSession, tables_dir: str,
               shards: Sequence[int | None] | None = (3, 1, 3),
               index_dir: str | None = None) -> DataFrame:
    """Postings of the listed shards read back from a stored index of all shards."""
    index_dir = _index_all(spark, tables_dir, index_dir)
    return index_store.load_postings(spark, index_dir, shards)


def refresh_index(spark: SparkSession, tables_dir: str,
                  shards: Sequence[int] = (0, 1, 1, 2), index_dir: str | None = None) -> DataFrame:
    """Index the requested shards that lack a finished index: shard, built."""
    index_dir = index_dir or work_dir(spark, "index")
    return index_store.refresh_index(tables.corpus_lines(spark, tables_dir), index_dir, shards)


def lookup_postings(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD,
                    shards: Sequence[int | None] | None = None,
                    index_dir: str | None = None) -> DataFrame:
    """One (shard, doc_id) row per occurrence of an exact keyword in the stored index."""
    index_dir = _index_all(spark, tables_dir, index_dir)
    return ops.lookup_postings(index_store.load_postings(spark, index_dir, shards), keyword, shards)


def indexed_search(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD,
                   shards: Sequence[int | None] | None = None,
                   index_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Exact keyword lookup in the stored index: request_pos, shard, doc_id, url.

    Only the requested shards' folders are read.  ``<out_dir>/hits`` keeps the result,
    ``<out_dir>/misses`` the requested shards without a hit.
    """
    index_dir = _index_all(spark, tables_dir, index_dir, shards)
    return search_index(spark, index_dir, keyword, shards, out_dir)[0]


def search_index(spark: SparkSession, index_dir: str, keyword: str | None, shards: Sequence[int | None] | None = None,
                 out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Hits, and the requested shards without one, of a keyword in a stored index.

    Without a list of shards all that the index knows are searched in ascending order.
    Both results are stored in ``out_dir``.
    """
    out_dir = (out_dir or work_dir(spark, "indexed_search")).rstrip("/")
    postings = index_store.load_postings(spark, index_dir, shards)
    urls = index_store.load_urls(spark, index_dir, shards)
    known = index_store.catalogue(spark, index_dir).select("shard")
    hits = materialize(ops.indexed_search(postings, urls, keyword, shards, known), f"{out_dir}/hits")
    requested = known if shards is None else ops.request_positions(spark, shards).where("shard is not null")
    misses = materialize(requested.join(hits.select("shard").distinct(), "shard", "left_anti").select("shard"),
                         f"{out_dir}/misses")
    return hits.orderBy("request_pos", "doc_id"), misses


def shards_without_match(spark: SparkSession, tables_dir: str, keyword: str = "Straße",
                         shards: Sequence[int] = tuple(range(10)),
                         index_dir: str | None = None) -> DataFrame:
    """Each requested shard (repeats kept) where the exact keyword has no posting."""
    index_dir = _index_all(spark, tables_dir, index_dir)
    return ops.shards_without_match(index_store.load_postings(spark, index_dir, shards),
                                    keyword, list(shards))


def ranked_indexed_search(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD,
                          index_dir: str | None = None) -> DataFrame:
    """Exact-keyword hits of the stored index ordered by the link rank of their host:
    shard, doc_id, url, host, rank (rank descending, NULL last, then url)."""
    from linkscope.plans.ranking import rank_hosts
    from linkscope.plans.search import url_host

    index_dir = _index_all(spark, tables_dir, index_dir)
    postings = index_store.load_postings(spark, index_dir)
    urls = index_store.load_urls(spark, index_dir)
    hits = ops.expand_tf(ops.term_hits(postings, keyword).join(urls, ["shard", "doc_id"]),
                         "shard", "doc_id", "url").withColumn("host", url_host())
    ranks = (rank_hosts(spark, tables_dir).groupBy(F.col("url").alias("_label"))
             .agg(F.max("rank").alias("rank")))
    return (hits.join(ranks, hits["host"] == ranks["_label"], "left")
            .select("shard", "doc_id", "url", "host", "rank")
            .orderBy(F.col("rank").desc_nulls_last(), F.col("url").asc_nulls_last()))


def host_term_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host of the corpus urls: documents (records), occurrences (indexed entries),
    distinct_terms (exact) and rank (its link rank, NULL if unranked): host, documents,
    occurrences, distinct_terms, rank.  Records whose url has no host are left out."""
    from linkscope.plans.ranking import rank_hosts
    from linkscope.plans.search import url_host

    rows = ops.index_rows(tables.corpus_lines(spark, tables_dir)).withColumn("host", url_host())
    docs = (rows.where(F.col("kind") == "header").where(F.col("host").isNotNull())
            .groupBy("host").agg(F.count(F.lit(1)).alias("documents")))
    per_term = (rows.where((F.col("kind") == "entry") & F.col("doc_id").isNotNull()
                           & F.col("host").isNotNull())
                .groupBy("host", "term").agg(F.count(F.lit(1)).alias("_n")))
    terms = per_term.groupBy("host").agg(F.sum("_n").alias("occurrences"),
                                         F.count(F.lit(1)).alias("distinct_terms"))
    ranks = (rank_hosts(spark, tables_dir).groupBy(F.col("url").alias("host"))
             .agg(F.max("rank").alias("rank")))
    return (docs.join(terms, "host", "left").join(ranks, "host", "left")
            .select("host", "documents",
                    F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                    F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
                    "rank"))


def index_shard_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: documents, empty documents, terms, postings, occurrences, max tf."""
    lines = tables.corpus_lines(spark, tables_dir)
    return ops.shard_statistics(ops.build_postings(lines), ops.document_urls(lines))


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact term: occurrences, documents, shards."""
    return ops.term_statistics(ops.build_postings(tables.corpus_lines(spark, tables_dir)))


def top_terms_per_shard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent exact terms of every shard, ties at the cut kept."""
    return ops.top_terms_per_shard(ops.build_postings(tables.corpus_lines(spark, tables_dir)), k)


def parse_search_arguments(args: Sequence[str]) -> tuple[str, list[int]] | None:
    """Parse ``-k KEYWORD (data | SHARD...)``.

    Returns None when nothing is to be searched (fewer than three arguments or a
    first argument other than ``-k``).  ``data`` means shards 0, 1 and 2.  Raises
    ``ValueError`` naming the first shard argument that is not a decimal integer.
    """
    if len(args) < 3 or args[0] != "-k":
        return None
    keyword = args[1]
    if args[2] == "data":
        return keyword, [0, 1, 2]
    shards = []
    for a in args[2:]:
        text = a.strip()
        body = text[1:] if text[:1] in "+-" else text
        if not body.isdigit() or not body.isascii():
            raise ValueError(f"shard argument is not an integer: {a!r}")
        shards.append(int(text))
    return keyword, shards


def search_command(spark: SparkSession, tables_dir: str,
                   args: Sequence[str] = ("-k", DEFAULT_KEYWORD, "data"),
                   index_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Command-line indexed search over the corpus of ``tables_dir``.

    Missing shard indexes are built first (as ``refresh_index`` does).  Unparsable
    shard arguments are reported on stderr and give no rows.  Hits and requested shards
    without one are stored in ``out_dir``, as ``indexed_search`` does.
    """
    empty = spark.createDataFrame([], "request_pos INT, shard INT, doc_id BIGINT, url STRING")
    try:
        parsed = parse_search_arguments(args)
    except ValueError as err:
        print(f"search: {err}", file=sys.stderr)
        return empty
    if parsed is None:
        return empty
    keyword, shards = parsed
    index_dir = _index_all(spark, tables_dir, index_dir, shards)
    return search_index(spark, index_dir, keyword, shards, out_dir)[0]


def load_urls(spark: SparkSession, tables_dir: str, shards: Sequence[int | None] | None = None,
              index_dir: str | None = None) -> DataFrame:
    """Url lists read back from a stored index of all shards."""
    index_dir = _index_all(spark, tables_dir, index_dir)
    return index_store.load_urls(spark, index_dir, shards)


# ---- reference SQL (DuckDB, over views named after the tables) -------------------

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_IDX = f"WITH {corpus_sql.CORPUS_FRAMING_CTES}"

# Postings: one row per (shard, term, doc_id) with its entry count.
INDEX_CORPUS_SQL = f"""{_IDX}
SELECT shard, term, doc_id, count(*) AS tf FROM cl_entries
WHERE doc_id IS NOT NULL GROUP BY shard, term, doc_id"""

BUILD_INDEX_NESTED_SQL = f"""{_IDX}
SELECT shard, term, list(doc_id ORDER BY doc_id) AS doc_ids FROM cl_entries
WHERE doc_id IS NOT NULL GROUP BY shard, term"""

SAVE_INDEX_SQL = f"""{_IDX},
p AS (SELECT shard, count(*) AS postings, sum(tf) AS occurrences
      FROM (SELECT shard, term, doc_id, count(*) AS tf FROM cl_entries
            WHERE doc_id IS NOT NULL GROUP BY ALL) GROUP BY shard),
u AS (SELECT shard, count(*) AS documents FROM cl_headers GROUP BY shard)
SELECT s.shard, coalesce(p.postings, 0) AS postings, coalesce(u.documents, 0) AS documents,
       CAST(coalesce(p.occurrences, 0) AS BIGINT) AS occurrences
FROM (SELECT DISTINCT shard FROM corpus_lines) s
LEFT JOIN p ON s.shard = p.shard LEFT JOIN u ON s.shard = u.shard"""

LOAD_INDEX_SQL = f"""{_IDX}
SELECT shard, term, doc_id, count(*) AS tf FROM cl_entries
WHERE doc_id IS NOT NULL AND shard IN (3, 1) GROUP BY shard, term, doc_id"""

REFRESH_INDEX_SQL = """
SELECT r.shard, r.shard IN (SELECT shard FROM corpus_lines) AS built
FROM (SELECT unnest([0, 1, 2]) AS shard) r"""

LOOKUP_POSTINGS_SQL = f"""{_IDX}
SELECT shard, doc_id FROM cl_entries
WHERE doc_id IS NOT NULL AND term = {_sql_text(DEFAULT_KEYWORD)}"""

INDEXED_SEARCH_SQL = f"""{_IDX},
positions AS (SELECT shard, CAST(row_number() OVER (ORDER BY shard) - 1 AS INTEGER) AS request_pos
              FROM (SELECT DISTINCT shard FROM corpus_lines))
SELECT p.request_pos, e.shard, e.doc_id, e.url
FROM cl_entries e JOIN positions p ON e.shard = p.shard
WHERE e.doc_id IS NOT NULL AND e.term = {_sql_text(DEFAULT_KEYWORD)}"""

SHARDS_WITHOUT_MATCH_SQL = f"""{_IDX}
SELECT r.shard FROM (SELECT unnest(range(10)) AS shard) r
WHERE r.shard NOT IN (SELECT shard FROM cl_entries
                      WHERE doc_id IS NOT NULL AND term = {_sql_text('Straße')})"""

SEARCH_COMMAND_SQL = f"""{_IDX}
SELECT CAST(e.shard AS INTEGER) AS request_pos, e.shard, e.doc_id, e.url
FROM cl_entries e
WHERE e.doc_id IS NOT NULL AND e.term = {_sql_text(DEFAULT_KEYWORD)} AND e.shard IN (0, 1, 2)"""

INDEX_SHARD_STATS_SQL = f"""{_IDX},
post AS (SELECT shard, term, doc_id, count(*) AS tf FROM cl_entries
         WHERE doc_id IS NOT NULL GROUP BY ALL),
docs AS (SELECT h.shard, count(*) AS documents,
                count(*) FILTER (WHERE NOT EXISTS (
                    SELECT 1 FROM post p WHERE p.shard = h.shard AND p.doc_id = h.doc_id))
                    AS empty_documents
         FROM cl_headers h GROUP BY h.shard),
agg AS (SELECT shard, count(DISTINCT term) AS terms, count(*) AS postings,
               sum(tf) AS occurrences, max(tf) AS max_tf FROM post GROUP BY shard)
SELECT d.shard, d.documents, d.empty_documents, coalesce(a.terms, 0) AS terms,
       coalesce(a.postings, 0) AS postings, CAST(coalesce(a.occurrences, 0) AS BIGINT) AS occurrences,
       coalesce(a.max_tf, 0) AS max_tf
FROM docs d LEFT JOIN agg a ON d.shard = a.shard"""

TERM_STATISTICS_SQL = f"""{_IDX}
SELECT term, count(*) AS occurrences, count(DISTINCT (shard, doc_id)) AS documents,
       count(DISTINCT shard) AS shards
FROM cl_entries WHERE doc_id IS NOT NULL GROUP BY term"""

TOP_TERMS_PER_SHARD_SQL = f"""{_IDX},
occ AS (SELECT shard, term, count(*) AS occurrences FROM cl_entries
        WHERE doc_id IS NOT NULL GROUP BY shard, term)
SELECT shard, term, occurrences, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY shard ORDER BY occurrences DESC) AS rnk FROM occ)
WHERE rnk <= 10"""


def _ranked_indexed_search_sql() -> str:
    from linkscope.plans import ranking as ranking_sql
    return f"""{_IDX},
{ranking_sql.rank_ctes()},
ranks AS (SELECT url AS label, max(rank) AS rank FROM g_labelled
          WHERE rank IS NOT NULL AND url IS NOT NULL AND url <> '' GROUP BY url),
hits AS (SELECT shard, doc_id, url, CASE WHEN strpos(url, '://') > 0
                                          THEN regexp_extract(url, '://([^/?]*)', 1) END AS host
         FROM cl_entries WHERE doc_id IS NOT NULL AND term = {_sql_text(DEFAULT_KEYWORD)})
SELECT h.shard, h.doc_id, h.url, h.host, r.rank FROM hits h LEFT JOIN ranks r ON h.host = r.label"""


RANKED_INDEXED_SEARCH_SQL = _ranked_indexed_search_sql()


def _host_term_profile_sql() -> str:
    from linkscope.plans import ranking as ranking_sql
    host = "CASE WHEN strpos(url, '://') > 0 THEN regexp_extract(url, '://([^/?]*)', 1) END"
    return f"""{_IDX},
{ranking_sql.rank_ctes()},
ranks AS (SELECT url AS host, max(rank) AS rank FROM g_labelled
          WHERE rank IS NOT NULL AND url IS NOT NULL AND url <> '' GROUP BY url),
docs AS (SELECT {host} AS host, count(*) AS documents FROM cl_headers
         WHERE {host} IS NOT NULL GROUP BY 1),
terms AS (SELECT {host} AS host, count(*) AS occurrences, count(DISTINCT term) AS distinct_terms
          FROM cl_entries WHERE doc_id IS NOT NULL AND {host} IS NOT NULL GROUP BY 1)
SELECT d.host, d.documents, coalesce(t.occurrences, 0) AS occurrences,
       coalesce(t.distinct_terms, 0) AS distinct_terms, r.rank
FROM docs d LEFT JOIN terms t ON d.host = t.host LEFT JOIN ranks r ON d.host = r.host"""


HOST_TERM_PROFILE_SQL = _host_term_profile_sql()
