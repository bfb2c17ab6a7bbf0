"""Declared schemas of every input table and stored artefact (never inferred)."""

from pyspark.sql import types as T

CORPUS_LINES = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

HOST_LINKS = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

HOSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("host", T.StringType()),
])

LINK_FEED = T.StructType([
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("shards", T.ArrayType(T.IntegerType())),
    T.StructField("mode", T.StringType()),
])

ENTRY = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("term", T.StringType()),
])

CORPUS = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("entries", T.ArrayType(ENTRY)),
])

POSTINGS = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("tf", T.LongType()),
])

URLS = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("url", T.StringType()),
])

INDEX_MARKERS = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("finished", T.BooleanType()),
    T.StructField("postings", T.LongType()),
    T.StructField("documents", T.LongType()),
    T.StructField("occurrences", T.LongType()),
    T.StructField("digest", T.StringType()),
    T.StructField("source", T.StringType()),
])

MATRIX = T.StructType([
    T.StructField("dst", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("weight", T.DoubleType()),
])

VECTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

RANKED = T.StructType([
    T.StructField("rank", T.DoubleType()),
    T.StructField("url", T.StringType()),
])

TABLES = {
    "corpus_lines": CORPUS_LINES,
    "host_links": HOST_LINKS,
    "hosts": HOSTS,
    "link_feed": LINK_FEED,
    "search_requests": SEARCH_REQUESTS,
}
