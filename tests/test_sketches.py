"""Approximate statistics stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from support import data_dir
from linkscope.operators import corpus, graph
from linkscope.plans import sketches
from linkscope.sources import tables

FOLDER = "sf0.01"


def test_distinct_terms_per_shard(spark):
    folder = data_dir(FOLDER)
    exact = {r.shard: r.n for r in corpus.index_entries(tables.corpus_lines(spark, folder))
             .groupBy("shard").agg(F.countDistinct("term").alias("n")).collect()}
    est = {r.shard: r.distinct_terms for r in sketches.approx_distinct_terms(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_heavy_hitters(spark):
    folder = data_dir(FOLDER)
    entries = corpus.index_entries(tables.corpus_lines(spark, folder))
    n = entries.count()
    exact = {r.term: r["count"] for r in entries.groupBy("term").count().collect()}
    est = {r.term: r.occurrences_est for r in sketches.approx_top_terms(spark, folder).collect()}
    share = 0.001
    assert {t for t, c in exact.items() if c >= share * n} <= est.keys()
    assert all(exact[t] >= share * n / 2 for t in est)
    assert all(abs(est[t] - exact[t]) <= 0.0005 * n for t in est)


def test_in_degree_quantiles(spark):
    folder = data_dir(FOLDER)
    degrees = sorted(r.in_degree for r in graph.in_degree(tables.host_links(spark, folder)).collect())
    m = len(degrees)
    for row in sketches.approx_in_degree_quantiles(spark, folder).collect():
        at_most = sum(1 for d in degrees if d <= row.in_degree)
        assert (row.q - 0.001) * m - 1 <= at_most
        assert row.in_degree in degrees
        below = sum(1 for d in degrees if d < row.in_degree)
        assert below <= (row.q + 0.001) * m + 1


def test_distinct_linked_hosts(spark):
    folder = data_dir(FOLDER)
    links = tables.host_links(spark, folder)
    exact = links.agg(F.countDistinct("src"), F.countDistinct("dst")).first()
    hosts = links.select(F.explode(F.array("src", "dst"))).distinct().count()
    est = sketches.approx_distinct_linked_hosts(spark, folder).first()
    assert abs(est.sources - exact[0]) <= 0.02 * exact[0]
    assert abs(est.targets - exact[1]) <= 0.02 * exact[1]
    assert abs(est.hosts - hosts) <= 0.02 * hosts
