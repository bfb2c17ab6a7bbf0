"""Streams fed in installments (restarting from the checkpoint in between) end with
exactly the batch answer: nothing lost, nothing written twice."""

import glob
import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from support import data_dir
from linkscope.operators.index import build_postings
from linkscope.sources import index_store, tables
from linkscope.sources.text import parse_edges
from linkscope.streaming import corpus as stream_corpus
from linkscope.streaming import feed as stream_feed


def _split(df, staging, source, parts, order):
    """Write ``df`` as ``parts`` files in ``order``; return them, not yet in ``source``."""
    df.repartitionByRange(parts, *order).write.parquet(staging)
    os.makedirs(source, exist_ok=True)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


def _deliver(files, source):
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


def test_feed_validation_is_exactly_once(spark, scratch):
    feed = tables.link_feed(spark, data_dir("sf0.01"))
    source = os.path.join(scratch, "source")
    files = _split(feed, os.path.join(scratch, "staging"), source, 3, ["seen_at"])
    out = os.path.join(scratch, "out")
    _deliver(files[:1], source)
    stream_feed.validate_feed_stream(spark, source, out, max_files_per_trigger=1)
    _deliver(files[1:], source)
    links, quarantine = stream_feed.validate_feed_stream(spark, source, out, max_files_per_trigger=1)
    parsed = parse_edges(feed)
    expected_links = parsed.where(F.col("status") == "kept").select("seen_at", "src", "dst")
    expected_bad = parsed.where(F.col("status") == "invalid").select("seen_at", "line")
    got_links = spark.read.parquet(links).drop("batch")
    got_bad = spark.read.parquet(quarantine).drop("batch")
    assert sorted(got_links.collect()) == sorted(expected_links.collect())
    assert sorted(got_bad.collect()) == sorted(expected_bad.collect())


def test_index_stream_with_records_split_over_batches(spark, scratch):
    lines = tables.corpus_lines(spark, data_dir("sf0.001"))
    source = os.path.join(scratch, "source")
    files = _split(lines, os.path.join(scratch, "staging"), source, 5, ["shard", "line_no"])
    out = os.path.join(scratch, "out")
    _deliver(files[:3], source)
    stream_corpus.index_stream(spark, source, out, max_files_per_trigger=1)
    _deliver(files[3:], source)
    index_dir = stream_corpus.index_stream(spark, source, out, max_files_per_trigger=1)
    got = index_store.load_postings(spark, index_dir)
    assert sorted(got.collect()) == sorted(build_postings(lines).collect())
