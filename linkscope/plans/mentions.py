"""Jobs over the mentions of the corpus: a dictionary of anchor texts, and ranked entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import mentions as ops
from linkscope.plans import corpus as corpus_sql
from linkscope.plans import ranking
from linkscope.plans.search import url_host
from linkscope.sources import tables


def anchor_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries each anchor text links to, with their shares: anchor, target, mentions, share."""
    return ops.anchor_targets(tables.corpus_lines(spark, tables_dir))


def rank_linked_entries(spark: SparkSession, tables_dir: str, max_links: int = ranking.LIMIT) -> DataFrame:
    """Entries by the link rank of the hosts whose pages mention them: target, mentions, hosts, score."""
    ranks = ranking.rank_hosts(spark, tables_dir).groupBy(F.col("url").alias("host")).agg(F.max("rank").alias("rank"))
    mentions = ops.host_mentions(tables.corpus_lines(spark, tables_dir), url_host())
    return ranking.rounded(ops.rank_targets(mentions, ranks, max_links), "score").orderBy(F.desc("score"))


# ---- reference SQL (DuckDB, over views named after the tables) -------------------

_MENTIONS = f"""{corpus_sql.CORPUS_FRAMING_CTES},
mentions AS (SELECT e.url, lower(upper(e.term)) AS anchor, string_split(s.s, chr(9))[4] AS target
             FROM cl_entries e JOIN cl_stripped s ON s.shard = e.shard AND s.line_no = e.line_no
             WHERE e.tag = 'MENTION' AND string_split(s.s, chr(9))[4] <> '')"""

ANCHOR_TARGETS_SQL = f"""WITH {_MENTIONS}
SELECT anchor, target, count(*) AS mentions, count(*) / sum(count(*)) OVER (PARTITION BY anchor) AS share
FROM mentions GROUP BY anchor, target"""

RANK_LINKED_ENTRIES_SQL = f"""WITH {_MENTIONS},
{ranking.rank_ctes()},
ranks AS (SELECT url AS host, max(rank) AS rank FROM g_labelled
          WHERE rank IS NOT NULL AND url IS NOT NULL AND url <> '' GROUP BY url),
links AS (SELECT target, CASE WHEN strpos(url, '://') > 0 THEN regexp_extract(url, '://([^/?]*)', 1) END AS host
          FROM mentions),
passed AS (SELECT l.host, any_value(r.rank) / count(*) AS each FROM links l JOIN ranks r ON r.host = l.host
           GROUP BY l.host HAVING count(*) <= {ranking.LIMIT})
SELECT l.target, count(*) AS mentions, count(DISTINCT l.host) AS hosts,
       {ranking.round_sql('coalesce(sum(p.each), 0)')} AS score
FROM links l LEFT JOIN passed p ON p.host = l.host GROUP BY l.target"""
