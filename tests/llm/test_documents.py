"""Fingerprints and language identification."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linkscope.llm import fingerprints, language
from linkscope.llm.inputs import documents
from llm_rows import edited_texts, odd_documents


def test_shared_passages_share_a_hash(spark):
    pick = random.Random(9)
    words = lambda n: [str(pick.randrange(10**6)) for _ in range(n)]
    passage = words(fingerprints.GRAM + fingerprints.WINDOW - 1)
    texts = [" ".join(words(pick.randint(0, 40)) + passage + words(pick.randint(0, 40))) for _ in range(40)]
    rows = odd_documents(spark, texts).select(fingerprints.chosen_hashes(fingerprints.winnow(F.col("text"))).alias("h"))
    assert set.intersection(*(set(r.h) for r in rows.collect()))


def test_the_rightmost_smallest_hash_of_every_window_is_chosen(spark):
    texts = [t for t in edited_texts(10, 60) if len(t or "") < 1000]
    gram, window = 2, 4
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), "[ \\t-\\r]+"), "")
    word = lambda n: F.xxhash64(F.get(words, n))
    hashed = F.when(F.size(words) == 0, F.array().cast("array<bigint>")).when(
        F.size(words) == 1, F.array(F.shiftrightunsigned(F.xxhash64(word(F.lit(0))), 31))).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0))),
                    lambda n: F.shiftrightunsigned(F.xxhash64(word(n), word(n + 1)), 31)))
    rows = odd_documents(spark, texts).select(
        hashed.alias("all"), fingerprints.positions(fingerprints.winnow(F.coalesce("text", F.lit("")), gram, window)).alias("at"))
    for row in rows.collect():
        starts = range(max(1, len(row.all) - window + 1)) if row.all else []
        expected = {min(range(s, min(s + window, len(row.all))), key=lambda i: (row.all[i], -i)) for s in starts}
        assert set(row["at"]) == expected


def test_languages_of_held_out_documents(spark):
    docs = documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    out = language.held_out(docs["doc_id"])
    languages, table = language.learn_languages(docs.where(~out))
    found = language.identify(docs.where(out), languages, table)
    right = found.join(docs.where("lang is not null"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_mixed_and_unclear_texts(spark):
    table = odd_documents(spark, ["abab abba baab " * 30, "xyxy yxxy xyyx " * 30]).withColumn(
        "lang", F.when(F.col("doc_id") == 0, "one").otherwise("two"))
    languages, model = language.learn_languages(table)
    texts = [None, "", "12 !?", "b", "baba abab " * 40, "abab baab " * 30 + "yxyx xyxy " * 60]
    rows = {r.doc_id: r for r in language.identify(odd_documents(spark, texts), languages, model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3
    assert rows[3].lang_pred in languages and rows[4].languages == ["one"]
    assert rows[5].languages == ["two", "one"] and 0.5 < rows[5].score < 0.8
    assert language.identify(table, [], model[:, :0]).select("lang_pred").distinct().collect()[0][0] == "und"


def test_a_text_may_mix_all_languages(spark):
    words = {"one": "abab abba baab ", "two": "xyxy yxxy xyyx ", "three": "mnmn nmmn mnnm ",
             "four": "klkl lkkl kllk ", "five": "stst tsst stts "}
    table = odd_documents(spark, [w * 30 for w in words.values()]).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, words)), F.col("doc_id").cast("int") + 1))
    languages, model = language.learn_languages(table)
    mixed = "".join(w * 20 * (n + 2) for n, w in enumerate(words.values()))
    row = language.identify(odd_documents(spark, [mixed]), languages, model).first()
    assert row.languages == ["five", "four", "three", "two", "one"] and abs(row.score - 6 / 20) < 0.02


def test_memory_of_identification_follows_a_slice():
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghij", k=7)) for _ in range(5000)]
    texts = [" ".join(pick.choices(words, k=250)) for _ in range(2000)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    table = np.full((1 << language.GRAM_BITS, 4), 0.5)
    tracemalloc.start()
    try:
        found = sum(len(b) for b in language._predicted(iter([batch]), list("abcd"), table, []))
        assert found == len(texts) and tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
