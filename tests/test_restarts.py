"""Runs that are started again in their folder, and inputs that change between runs."""

import os

import pytest
from linkscope.plans import ranking, sketches
from linkscope.sources import index_store
from support import data_dir, lines_df


def test_ranking_runs_again_in_its_folder(spark, scratch):
    folder, run = data_dir("sf0.001"), f"{scratch}/run"
    os.makedirs(f"{run}/matrix")  # left by a run that stopped while writing
    first = ranking.rank_hosts(spark, folder, run_dir=run).collect()
    assert first and ranking.rank_hosts(spark, folder, run_dir=run).collect() == first
    values = sorted(ranking.final_vector(spark, folder, run_dir=run).collect())
    assert sorted(ranking.final_vector(spark, folder, run_dir=run).collect()) == values


def test_a_shard_without_entries_loses_its_old_postings(spark, scratch):
    header = "URL\thttp://a.test/"
    index_store.save_index(lines_df(spark, {0: [header, "TOKEN\told"], 1: [header, "TOKEN\tkept"]}), scratch)
    index_store.save_index(lines_df(spark, {0: ["URL\thttp://b.test/"]}), scratch)
    assert [r.term for r in index_store.load_postings(spark, scratch).collect()] == ["kept"]
    assert {r.url for r in index_store.load_urls(spark, scratch, [0]).collect()} == {"http://b.test/"}


def test_small_shares_are_answered(spark):
    assert sketches.approx_top_terms(spark, data_dir("sf0.001"), share=0.0001).count() > 0


def test_close_ranks_stay_apart(spark):
    rows = ranking.rounded(spark.createDataFrame([(1.0000000001,), (1.0000000002,)], "value double")).collect()
    assert rows[0].value < rows[1].value


def test_a_stage_is_used_again_only_if_it_fits(spark, scratch):
    folder, run = data_dir("sf0.001"), f"{scratch}/run"
    every = ranking.rank_hosts(spark, folder, run_dir=run).collect()
    few = ranking.rank_hosts(spark, folder, max_out_degree=3, run_dir=run).collect()
    assert few == ranking.rank_hosts(spark, folder, max_out_degree=3, run_dir=f"{scratch}/new").collect() != every
    assert ranking.rank_hosts(spark, folder, run_dir=run).collect() == every
    assert ranking.rank_hosts(spark, folder, rounds=2, run_dir=run).collect() != every
