"""Physical plan properties the jobs rely on at scale."""

import re

from pyspark import StorageLevel

from support import data_dir
from linkscope.operators import graph, search
from linkscope.plans import index
from linkscope.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    """The executed plan; for an adaptive plan that has run, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_keyword_count_is_one_scan_and_one_shuffle(spark):
    lines = tables.corpus_lines(spark, data_dir("sf0.001"))
    df = search.keyword_count(lines, "colydensul")
    df.collect()
    text = _plan(df)
    assert text.count("Exchange") == 1
    assert "partial_count" in text
    assert "Window" not in text


def test_exact_term_probe_reaches_the_scan(spark):
    folder = data_dir("sf0.001")
    postings = index.lookup_postings(spark, folder, "colydensul", [1, 2])
    text = _plan(postings)
    assert "EqualTo(term,colydensul)" in text
    assert re.search(r"PartitionFilters: \[shard#\d+ IN \(1,2\)\]", text)


def test_matrix_is_not_shuffled_inside_the_loop(spark, scratch):
    folder = data_dir("sf0.001")
    m = graph.transition_matrix(tables.host_links(spark, folder))
    m.write.parquet(f"{scratch}/m")
    m = spark.read.parquet(f"{scratch}/m")
    graph.initial_vector(m).write.parquet(f"{scratch}/x")
    x = spark.read.parquet(f"{scratch}/x")
    cached = m.repartition(4, "src").sortWithinPartitions("src").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        step = graph.multiply(cached, x, unique_ids=True)
        step.collect()
        loop = _plan(step).split("InMemoryRelation")[0]
        assert "SortMergeJoin" in loop
        assert "Exchange hashpartitioning(src" not in loop
        assert "Sort [src" not in loop
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        cached.unpersist()


def test_hub_links_are_dropped_before_any_shuffle(spark):
    edges = tables.host_links(spark, data_dir("sf0.001"))
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for name in settings:   # above the size of the hub set, below that of the degrees
            spark.conf.set(name, "2000")
        m = graph.transition_matrix(edges)
        m.collect()
        plan = _plan(m)
    finally:
        for name in settings:
            spark.conf.unset(name)
    anti = next(n for n, line in enumerate(plan.splitlines()) if "LeftAnti" in line)
    assert "BroadcastHashJoin" in plan.splitlines()[anti]
    assert "SortMergeJoin" in plan[:plan.index("LeftAnti")]
    below = "\n".join(plan.splitlines()[anti:])
    assert "hashpartitioning(src" not in below[:below.index("FileScan")]
