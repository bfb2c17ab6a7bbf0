"""The stored index: refresh resumes, save replaces only its shards, load prunes."""

import os
import shutil

from pyspark.sql import functions as F

from support import lines_df
from linkscope.operators import index
from linkscope.sources import index_store

# Made-up shard texts for the tests.
SHARDS = {
    0: ["URL\thttp://b.example/1", "TOKEN\tspark", "URL\thttp://a.example/2", "TOKEN\tSpark"],
    1: ["URL\thttp://c.example/3", "TOKEN\tSPARK", "TOKEN\tspark"],
    2: ["TOKEN\tonly-before-a-header"],
}


def _built(df):
    return {r.shard: r.built for r in df.collect()}


def test_refresh_builds_only_unfinished_shards(spark, scratch):
    lines = lines_df(spark, SHARDS)
    idx = os.path.join(scratch, "index")
    assert _built(index_store.refresh_index(lines, idx, [0])) == {0: True}
    assert _built(index_store.refresh_index(lines, idx, [0, 1, 1])) == {0: False, 1: True}
    assert _built(index_store.refresh_index(lines, idx, [0, 1, 7])) == {0: False, 1: False, 7: False}
    # a shard missing one of its two parts is not finished and is rebuilt
    shutil.rmtree(os.path.join(idx, "urls", "shard=0"))
    assert _built(index_store.refresh_index(lines, idx, [0, 1])) == {0: True, 1: False}
    expected = sorted(index.build_postings(lines).where(F.col("shard") < 2).collect())
    assert sorted(index_store.load_postings(spark, idx).collect()) == expected


def test_save_replaces_only_its_shards_and_load_prunes(spark, scratch):
    lines = lines_df(spark, SHARDS)
    idx = os.path.join(scratch, "index")
    stats = {r.shard: (r.postings, r.documents, r.occurrences)
             for r in index_store.save_index(lines, idx).collect()}
    assert stats == {0: (2, 2, 2), 1: (2, 1, 2), 2: (0, 0, 0)}
    changed = lines_df(spark, {1: ["URL\thttp://e.example/9", "TOKEN\tnew"]})
    index_store.save_index(changed, idx, [1])
    terms = {(r.shard, r.term) for r in index_store.load_postings(spark, idx).collect()}
    assert terms == {(0, "spark"), (0, "Spark"), (1, "new")}
    loaded = index_store.load_postings(spark, idx, [1, 1])
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "shard" in plan
    assert {r.shard for r in loaded.collect()} == {1}
    hits = index.lookup_postings(index_store.load_postings(spark, idx), "spark")
    assert "EqualTo(term,spark)" in hits._jdf.queryExecution().executedPlan().toString()
