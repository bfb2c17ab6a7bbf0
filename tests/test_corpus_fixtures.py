"""Record framing, indexing and keyword scans on small corpora built by the tests.

The hosts and terms below are made up for the tests.
"""

from pyspark.sql import functions as F

from support import lines_df
from linkscope.operators import corpus, index, search

SHARD0 = [
    "URL\thttp://b.example/1",
    "MENTION\tApache Spark\t10\thttp://wiki.example/Apache_Spark",
    "TOKEN\tspark\t40",
    "TOKEN\tspark\t55",
    "",
    "",
    "URL\thttp://a.example/2",
    "TOKEN\tSpark\t7",
    "MENTION\tspark\t21\thttp://wiki.example/Spark",
    "",
    "URL\thttp://d.example/empty",
]
SHARD1 = [
    "URL\thttp://c.example/3",
    "TOKEN\tSPARK\t3",
    "TOKEN\tStraße\t9",
]


def well_formed(spark):
    return lines_df(spark, {0: SHARD0, 1: SHARD1})


def test_number_documents(spark):
    rows = {(r.shard, r.doc_id): r.url for r in corpus.number_documents(well_formed(spark)).collect()}
    assert rows == {(0, 0): "http://b.example/1", (0, 1): "http://a.example/2",
                    (0, 2): "http://d.example/empty", (1, 0): "http://c.example/3"}


def test_nested_index(spark):
    nested = index.nest_postings(index.build_postings(well_formed(spark)))
    got = {(r.shard, r.term): r.doc_ids for r in nested.collect()}
    assert got == {(0, "Apache Spark"): [0], (0, "spark"): [0, 0, 1], (0, "Spark"): [1],
                   (1, "SPARK"): [0], (1, "Straße"): [0]}


def test_indexed_search_keeps_repeats_and_caller_order(spark):
    lines = well_formed(spark)
    postings, urls = index.build_postings(lines), index.document_urls(lines)
    hits = index.indexed_search(postings, urls, "spark", [0, 1, 0]).collect()
    assert [(r.request_pos, r.url[7]) for r in hits] == [
        (0, "b"), (0, "b"), (0, "a"), (2, "b"), (2, "b"), (2, "a")]
    missing = index.shards_without_match(postings, "spark", [0, 1, 1]).collect()
    assert sorted(r.shard for r in missing) == [1, 1]


def test_keyword_search_and_count(spark):
    lines = well_formed(spark)
    urls = [r.url[7] for r in search.keyword_search(lines, "spark").collect()]
    assert urls == ["a", "a", "b", "b", "c"]
    counts = {r.term: r.n for r in search.keyword_count(lines, "spark").collect()}
    assert counts == {"SPARK": 1, "Spark": 1, "spark": 3}
    assert [r.url for r in search.keyword_search(lines, "apache spark").collect()] == [
        "http://b.example/1"]
    for miss in ["Apache", "STRASSE", "sp.rk", "spar"]:
        assert search.keyword_count(lines, miss).count() == 0


def test_irregular_lines(spark):
    # One shard with every kind of irregular line the framing must handle.
    lines = lines_df(spark, {0: [
        "TOKEN\tearly",                 # before any header: NULL doc and url
        "  URL\tu\r",                   # padded header with CR
        "TOKEN\tcURL\t5",               # cURL does not start a record
        "TOKEN\tx\t9",
        "junk",                         # one field: skipped
        "note\ty",                      # indexed, not scanned
        "123\tz",                       # numeric tag: scanned
        "TOKEN\tw\r",                   # CR removed by stripping
        "URL\tu",                       # same url again: new record
        "TOKEN\t",                      # strips to one field
        "TOKEN\t\t7",                   # empty term
    ]})
    att = {r.line_no: (r.doc_id, r.url, r.tag, r.term)
           for r in corpus.attribute_lines(lines, block_lines=3).collect()}
    assert att[0] == (None, None, "TOKEN", "early")
    assert att[2] == (0, "u", "TOKEN", "cURL")
    assert att[5] == (0, "u", "note", "y")
    assert att[7] == (0, "u", "TOKEN", "w")
    assert att[10] == (1, "u", "TOKEN", "")
    assert 4 not in att and 9 not in att
    scanned = {r.term for r in corpus.term_occurrences(corpus.read_corpus(lines), True).collect()}
    assert "y" not in scanned and {"z", "w", "early", ""} <= scanned
    postings = {(r.term, r.doc_id) for r in index.build_postings(lines).collect()}
    assert ("early", None) not in postings and ("y", 0) in postings


def test_block_size_does_not_change_results(spark):
    lines = well_formed(spark)
    expected = sorted(corpus.attribute_lines(lines).collect())
    for block in (1, 2, 3, 7):
        assert sorted(corpus.attribute_lines(lines, block_lines=block).collect()) == expected


def test_read_corpus_records(spark):
    recs = {(r.shard, r.doc_id): [(e.tag, e.term) for e in r.entries]
            for r in corpus.read_corpus(well_formed(spark)).collect()}
    assert recs[(0, 2)] == []
    assert recs[(0, 0)] == [("MENTION", "Apache Spark"), ("TOKEN", "spark"), ("TOKEN", "spark")]
    assert len(recs) == 4


def test_select_shards_keeps_numbering(spark):
    lines = well_formed(spark)
    picked = corpus.read_corpus(corpus.select_shards(lines, [1, 1, None]))
    assert [(r.shard, r.doc_id) for r in picked.collect()] == [(1, 0)]
    assert corpus.select_shards(lines, []).count() == 0
    plan = corpus.select_shards(lines, [1]).where(F.lit(True))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "shard" in plan
