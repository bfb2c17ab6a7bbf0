"""The index follows tables and files that change between runs, and rebuilds no more than that."""

import gzip
import os
import time

import pytest
from linkscope.plans import index
from linkscope.sources import index_store
from support import data_dir, lines_df

# Made-up shard texts for the tests.
FIRST = {0: ["URL\thttp://a.test/1", "TOKEN\tspark"], 1: ["URL\thttp://b.test/1", "TOKEN\tspark", "TOKEN\told"],
         2: ["URL\thttp://c.test/1", "TOKEN\tgone"], 3: ["junk"]}
SECOND = {0: FIRST[0], 1: ["URL\thttp://b.test/1", "TOKEN\tnew"], 3: ["junk"], 4: ["URL\thttp://d.test/1", "TOKEN\tspark"]}


def write_files(folder, shards, zipped=()):
    os.makedirs(folder, exist_ok=True)
    for n, lines in shards.items():
        name, opened = f"{folder}/data-{n:05d}-of-00010", open
        if n in zipped:
            name, opened = f"{name}.gz", gzip.open
        with opened(name, "wt") as file:
            file.write("".join(line + "\n" for line in lines))


def written_at(index_dir):
    """When every file of postings and urls was written."""
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for part in ("postings", "urls") for at, _, names in os.walk(f"{index_dir}/{part}") for name in names
            if name.endswith(".parquet")}


def done(rows):
    return {r.shard: (r.action, r.documents, r.postings) for r in rows.collect()}


def test_a_search_reads_the_corpus_only_when_it_changed(spark, scratch, monkeypatch):
    table = f"{scratch}/corpus_lines.parquet"
    lines_df(spark, FIRST).write.parquet(table)
    search = lambda keyword, shards=None: [tuple(r)[:3] for r in index.indexed_search(
        spark, scratch, keyword, shards, f"{scratch}/index").collect()]
    assert search("spark") == [(0, 0, 0), (1, 1, 0)]
    monkeypatch.setattr(index_store, "shard_digests", lambda *_: pytest.fail("the corpus was read"))
    assert search("spark", [1, 3, 1]) == [(0, 1, 0), (2, 1, 0)]
    monkeypatch.undo()
    time.sleep(0.01)
    lines_df(spark, SECOND).write.mode("overwrite").parquet(table)
    assert search("spark") == [(0, 0, 0), (3, 4, 0)]
    assert search("old") == search("gone") == []


def test_hits_and_misses_are_stored_and_no_plan_scans_the_corpus(spark, scratch):
    folder = data_dir("sf0.001")
    hits = index.indexed_search(spark, folder, "nowhere at all", [3, 1, None, 3], f"{scratch}/index", f"{scratch}/out")
    assert hits.count() == 0
    assert sorted(r.shard for r in spark.read.parquet(f"{scratch}/out/misses").collect()) == [1, 3, 3]
    lookup = index.lookup_postings(spark, folder, index_dir=f"{scratch}/index")
    assert "corpus_lines" not in lookup._jdf.queryExecution().executedPlan().toString()
