"""Corpus framing jobs over the ``corpus_lines`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkscope.operators import corpus as ops
from linkscope.sources import tables


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every shard: shard, doc_id, url, entries[(tag, term)]."""
    return ops.read_corpus(tables.corpus_lines(spark, tables_dir))


def select_shards(spark: SparkSession, tables_dir: str,
                  shards: Sequence[int | None] | None = (2, 0, 1, 2)) -> DataFrame:
    """Records of the listed shards only; other shards are never read."""
    lines = ops.select_shards(tables.corpus_lines(spark, tables_dir), shards)
    return ops.read_corpus(lines)


def number_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record header with its shard-local document id: shard, doc_id, url."""
    return ops.number_documents(tables.corpus_lines(spark, tables_dir))


def attribute_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry line with its record: shard, line_no, doc_id, url, tag, term."""
    return ops.attribute_lines(tables.corpus_lines(spark, tables_dir))


def term_occurrences(spark: SparkSession, tables_dir: str,
                     upper_tags_only: bool = False) -> DataFrame:
    """One row per entry: shard, doc_id, url, pos, tag, term."""
    corpus = ops.read_corpus(tables.corpus_lines(spark, tables_dir))
    return ops.term_occurrences(corpus, upper_tags_only)


def repeated_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs heading more than one record: url, headers, shards."""
    return ops.repeated_urls(tables.corpus_lines(spark, tables_dir))


def corpus_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard line counts by class (blank, headers, entries, skipped, ...)."""
    return ops.line_audit(tables.corpus_lines(spark, tables_dir))


def corpus_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the parsers skip or treat differently, with the reason."""
    return ops.quarantine_lines(tables.corpus_lines(spark, tables_dir))


# ---- reference SQL (DuckDB, over views named after the tables) -------------------

def _white_space_sql() -> str:
    from linkscope.functions.text import WHITE_SPACE
    return "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)


# Classified corpus lines, records numbered per shard, and entries with their record.
CORPUS_FRAMING_CTES = f"""
cl_stripped AS (
    SELECT shard, line_no, line, trim(line, {_white_space_sql()}) AS s FROM corpus_lines
),
cl_classified AS (
    SELECT shard, line_no, line,
           CASE WHEN s = '' THEN 'blank'
                WHEN len(f) < 2 THEN 'one_field'
                WHEN f[1] = 'URL' THEN 'header'
                ELSE 'entry' END AS kind,
           f[1] AS f1, f[2] AS f2
    FROM (SELECT shard, line_no, line, s, string_split(s, chr(9)) AS f FROM cl_stripped)
),
cl_numbered AS (
    SELECT *, sum(CASE WHEN kind = 'header' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY shard ORDER BY line_no ROWS UNBOUNDED PRECEDING) - 1 AS d
    FROM cl_classified WHERE kind IN ('header', 'entry')
),
cl_headers AS (
    SELECT shard, line_no, d AS doc_id, f2 AS url FROM cl_numbered WHERE kind = 'header'
),
cl_entries AS (
    SELECT n.shard, n.line_no, CASE WHEN n.d >= 0 THEN n.d END AS doc_id, h.url,
           n.f1 AS tag, n.f2 AS term,
           (n.f1 <> '' AND upper(n.f1) = n.f1) AS scanned
    FROM cl_numbered n LEFT JOIN cl_headers h ON n.shard = h.shard AND n.d = h.doc_id
    WHERE n.kind = 'entry'
)"""


def _records_sql(shard_filter: str = "TRUE") -> str:
    return f"""WITH {CORPUS_FRAMING_CTES},
recs AS (
    SELECT shard, doc_id, url FROM cl_headers WHERE {shard_filter}
    UNION ALL
    SELECT DISTINCT shard, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
    FROM cl_entries WHERE doc_id IS NULL AND {shard_filter}
),
ents AS (
    SELECT shard, doc_id, list({{'tag': tag, 'term': term}} ORDER BY line_no) AS entries
    FROM cl_entries WHERE {shard_filter} GROUP BY shard, doc_id
)
SELECT r.shard, r.doc_id, r.url,
       coalesce(e.entries, CAST([] AS STRUCT(tag VARCHAR, term VARCHAR)[])) AS entries
FROM recs r LEFT JOIN ents e ON r.shard = e.shard AND r.doc_id IS NOT DISTINCT FROM e.doc_id"""


READ_CORPUS_SQL = _records_sql()

SELECT_SHARDS_SQL = _records_sql("shard IN (0, 1, 2)")

NUMBER_DOCUMENTS_SQL = f"""WITH {CORPUS_FRAMING_CTES}
SELECT shard, doc_id, url FROM cl_headers"""

ATTRIBUTE_LINES_SQL = f"""WITH {CORPUS_FRAMING_CTES}
SELECT shard, line_no, doc_id, url, tag, term FROM cl_entries"""

TERM_OCCURRENCES_SQL = f"""WITH {CORPUS_FRAMING_CTES}
SELECT shard, doc_id, url,
       CAST(row_number() OVER (PARTITION BY shard, doc_id ORDER BY line_no) - 1 AS INTEGER) AS pos,
       tag, term
FROM cl_entries"""

REPEATED_URLS_SQL = f"""WITH {CORPUS_FRAMING_CTES}
SELECT url, count(*) AS headers, count(DISTINCT shard) AS shards
FROM cl_headers GROUP BY url HAVING count(*) >= 2"""

CORPUS_LINE_AUDIT_SQL = f"""WITH {CORPUS_FRAMING_CTES},
first_header AS (SELECT shard, min(line_no) AS first FROM cl_headers GROUP BY shard),
repeats AS (
    SELECT shard, sum(n - 1) AS repeated_urls
    FROM (SELECT shard, url, count(*) AS n FROM cl_headers GROUP BY shard, url) GROUP BY shard
)
SELECT c.shard, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'entry') AS entries,
       count(*) FILTER (WHERE kind = 'entry' AND f1 <> '' AND upper(f1) = f1) AS scanned,
       count(*) FILTER (WHERE kind = 'one_field') AS one_field,
       count(*) FILTER (WHERE kind = 'entry' AND (f.first IS NULL OR c.line_no < f.first))
           AS before_header,
       count(*) FILTER (WHERE suffix(line, chr(13))) AS carriage_return,
       CAST(coalesce(max(r.repeated_urls), 0) AS BIGINT) AS repeated_urls
FROM cl_classified c LEFT JOIN first_header f ON c.shard = f.shard
LEFT JOIN repeats r ON c.shard = r.shard
GROUP BY c.shard"""

CORPUS_QUARANTINE_SQL = f"""WITH {CORPUS_FRAMING_CTES},
first_header AS (SELECT shard, min(line_no) AS first FROM cl_headers GROUP BY shard)
SELECT shard, line_no, line, reason FROM (
    SELECT c.shard, c.line_no, c.line,
           CASE WHEN kind = 'one_field' THEN 'one_field'
                WHEN kind = 'entry' AND (f.first IS NULL OR c.line_no < f.first) THEN 'before_header'
                WHEN kind = 'entry' AND upper(f1) <> f1 THEN 'tag_case' END AS reason
    FROM cl_classified c LEFT JOIN first_header f ON c.shard = f.shard
) WHERE reason IS NOT NULL"""
