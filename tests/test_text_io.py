"""Text readers and the tab-separated sink: classification, round trips, markers."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from linkscope.sources import text
from linkscope.sources.shards import read_shard_lines


def _classify(spark, parse, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line STRING")
    return {r.line: r for r in parse(df).collect()}


def test_edge_lines(spark):
    got = _classify(spark, text.parse_edges,
                    ["1 2", "1 2 ", "01 +2", "1  2", "1\t2", "1 ", "1 2 3", "", "a b", " 1",
                     "1 2\r", "1 99999999999999999999"])
    kept = {l for l, r in got.items() if r.status == "kept"}
    invalid = {l for l, r in got.items() if r.status == "invalid"}
    assert kept == {"1 2", "1 2 ", "01 +2"}
    assert invalid == {"a b", " 1", "1 2\r", "1 99999999999999999999"}
    assert (got["01 +2"].src, got["01 +2"].dst) == (1, 2)


def test_other_readers(spark):
    v = _classify(spark, text.parse_vertices, ["1 a", "1 a b", "1", "x a"])
    assert [v[k].status for k in ["1 a", "1 a b", "1", "x a"]] == ["kept", "skipped", "skipped", "invalid"]
    m = _classify(spark, text.parse_matrix, ["1\t2\t0.5", "1\t2", "1\t2\t", "1\t2\tx"])
    assert [m[k].status for k in ["1\t2\t0.5", "1\t2", "1\t2\t", "1\t2\tx"]] == [
        "kept", "skipped", "skipped", "invalid"]
    x = _classify(spark, text.parse_vector, ["1\t1", "1\t1.0E-4", "1\t", "1\t2\t3", "1\tx"])
    assert x["1\t1.0E-4"].value == 1.0e-4
    assert [x[k].status for k in ["1\t", "1\t2\t3", "1\tx"]] == ["skipped", "skipped", "invalid"]
    r = _classify(spark, text.parse_ranked, ["0.5\ta", "unknown\ta", "0.5\t", "x\ta"])
    assert r["unknown\ta"].status == "kept" and r["unknown\ta"].rank is None
    assert [r[k].status for k in ["0.5\t", "x\ta"]] == ["skipped", "invalid"]


def test_lines_are_split_once(spark):
    lines = spark.range(3).selectExpr("concat_ws('\t', id, id, id / 2) AS line")
    for rows in (text.kept(text.parse_matrix(lines), "dst", "src", "weight"), text.invalid(text.parse_matrix(lines), "line")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1


def test_write_tsv_round_trip_and_refusal(spark, scratch):
    ranked = spark.createDataFrame([(1.0e-4, "a"), (0.5, "b"), (None, "c"), (0.25, None), (2.0, "")],
                                   "rank DOUBLE, url STRING")
    out = os.path.join(scratch, "ranked")
    text.write_ranked_tsv(ranked, out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    lines = sorted(l for f in os.listdir(out) if f.startswith("part-")
                   for l in open(os.path.join(out, f), encoding="utf-8").read().splitlines())
    assert lines == sorted(["1.0E-4\ta", "0.5\tb", "unknown\tc", "0.25\t", "2.0\t"])
    back = text.kept(text.read_ranked(spark, out), "rank", "url").collect()
    assert sorted(back, key=str) == sorted([(1.0e-4, "a"), (0.5, "b"), (None, "c")], key=str)
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        text.write_ranked_tsv(ranked, out)
    assert sorted(os.listdir(out)) == before
    unmarked = os.path.join(scratch, "unmarked")
    text.write_ranked_tsv(ranked, unmarked, success_marker=False)
    assert not os.path.exists(os.path.join(unmarked, "_SUCCESS"))


def test_shard_files_plain_and_gzip(spark, scratch):
    shard0 = ["URL\tu0", "TOKEN\ta\r", "", "TOKEN\tb"] * 50
    shard1 = ["URL\tu1", "TOKEN\tc\r"] * 70
    with open(os.path.join(scratch, "data-00000-of-00010"), "w", encoding="utf-8") as f:
        f.write("\n".join(shard0))
    with gzip.open(os.path.join(scratch, "data-00001-of-00010.gz"), "wt", encoding="utf-8") as f:
        f.write("\n".join(shard1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_shard_lines(spark, [os.path.join(scratch, n) for n in
                                       ("data-00000-of-00010", "data-00001-of-00010.gz")]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_shard = {0: {}, 1: {}}
    for r in got:
        by_shard[r.shard][r.line_no] = r.line
    assert [by_shard[0][i] for i in range(len(shard0))] == shard0
    assert [by_shard[1][i] for i in range(len(shard1))] == shard1
