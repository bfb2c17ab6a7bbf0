"""Mentions: corpus entries that link an anchor text to the entry it stands for.

A mention line is ``MENTION<TAB>anchor<TAB>offset<TAB>target``; lines with fewer fields or an
empty target link nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import case_fold, strip_white_space
from linkscope.operators.corpus import BLOCK_LINES, attribute_to_headers, classify_lines, is_header

MENTION_TAG = "MENTION"


def mention_target() -> Column:
    """The fourth field of a mention line, NULL for any other line."""
    fields = F.split(strip_white_space("line"), "\t")
    return F.when((F.get(fields, 0) == MENTION_TAG) & (F.get(fields, 3) != ""), F.get(fields, 3))


def anchor_targets(lines: DataFrame) -> DataFrame:
    """What every anchor text links to: anchor (folded for case), target, mentions, share.

    Mentions are counted per anchor and target before an anchor's targets meet, so an anchor
    with very many mentions costs no more than its number of targets.
    """
    mentions = classify_lines(lines).withColumn("target", mention_target()).where("target is not null")
    counts = mentions.groupBy(case_fold("term").alias("anchor"), "target").agg(F.count(F.lit(1)).alias("mentions"))
    totals = counts.groupBy("anchor").agg(F.sum("mentions").alias("total"))
    return counts.join(totals, "anchor").select("anchor", "target", "mentions", (F.col("mentions") / F.col("total")).alias("share"))


def host_mentions(lines: DataFrame, host: Column, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Mentions per linking host and target: host (NULL without one), target, mentions.

    ``host`` is an expression over the ``url`` of the record that holds the mention.
    """
    rows = classify_lines(lines).withColumn("target", mention_target()).where(is_header() | F.col("target").isNotNull())
    linked = attribute_to_headers(rows.select("shard", "line_no", "kind", "url", "target"), block_lines)
    return linked.where("target is not null").groupBy(host.alias("host"), "target").agg(F.count(F.lit(1)).alias("mentions"))


def rank_targets(mentions: DataFrame, ranks: DataFrame, max_links: int) -> DataFrame:
    """What every target receives from the hosts that mention it: target, mentions, hosts, score.

    A host passes its rank on in equal parts along its links, or not at all if it has more
    than ``max_links``.  ``ranks`` has one row (host, rank) per host; a host without one
    counts as 0.
    """
    links = mentions.where("host is not null").groupBy("host").agg(F.sum("mentions").alias("links")) \
        .where(F.col("links") <= max_links)
    passed = links.join(ranks, "host").select("host", (F.col("rank") / F.col("links")).alias("each"))
    return mentions.join(passed, "host", "left").groupBy("target").agg(
        F.sum("mentions").alias("mentions"), F.count("host").alias("hosts"),
        F.coalesce(F.sum(F.col("mentions") * F.col("each")), F.lit(0.0)).alias("score"))
