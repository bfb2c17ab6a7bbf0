"""Approximate statistics with mergeable sketches (partial aggregation, fixed memory).

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use the Greenwald-Khanna summary of ``percentile_approx``;
* heavy hitters use the frequent-items sketch of ``approx_top_k``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators import corpus as corpus_ops
from linkscope.operators import graph
from linkscope.sources import tables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TOP_TERMS_TRACKED = 1 << 15


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct exact terms per shard (indexed entries): shard, distinct_terms."""
    entries = corpus_ops.index_entries(tables.corpus_lines(spark, tables_dir))
    return entries.groupBy("shard").agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("long").alias("distinct_terms"))


def approx_top_terms(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Terms with at least ``share`` of all indexed entries: term, occurrences_est.

    The sketch tracks enough items for ``share``, a power of two of at least
    ``TOP_TERMS_TRACKED``, and an estimate is off by at most eps * N with eps = 3.5 / tracked.  Listing terms whose estimate reaches
    (share - eps) * N keeps every true heavy hitter and, while eps < share / 4, no term
    below half the share.
    """
    tracked = max(TOP_TERMS_TRACKED, 1 << math.ceil(math.log2(14.5 / share)))
    eps = 3.5 / tracked
    k = min(tracked, int(math.ceil(1.0 / (share - eps))) + 1)
    entries = corpus_ops.index_entries(tables.corpus_lines(spark, tables_dir))
    summary = entries.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= (F.lit(share - eps) * F.col("n")))
            .select(F.col("t.item").alias("term"),
                    F.col("t.count").cast("long").alias("occurrences_est")))


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str,
                               quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Estimated quantiles of the in-degree of linked hosts: q, in_degree."""
    degrees = graph.in_degree(tables.host_links(spark, tables_dir))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = degrees.agg(F.percentile_approx("in_degree", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.posexplode("v").alias("i", "in_degree")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("in_degree").cast("long"))


def approx_distinct_linked_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sources, targets and hosts of the link graph."""
    links = tables.host_links(spark, tables_dir)
    rsd = DISTINCT_RSD / 2
    return links.agg(
        F.approx_count_distinct("src", rsd).cast("long").alias("sources"),
        F.approx_count_distinct("dst", rsd).cast("long").alias("targets"),
        F.hll_sketch_estimate(F.hll_union(
            F.hll_sketch_agg("src", 16), F.hll_sketch_agg("dst", 16))).alias("hosts"))
