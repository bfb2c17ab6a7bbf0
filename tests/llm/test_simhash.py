"""SimHash fingerprints and their groups against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import simhash
from llm_rows import edited_texts, odd_documents, split_words


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def groups(values, distance):
    """Smallest place reachable from every place by values ``distance`` bits apart at most."""
    label = list(range(len(values)))
    near = np.bitwise_count(np.array(values, "u8")[:, None] ^ np.array(values, "u8")) <= distance
    while True:
        new = [min(label[j] for j in np.flatnonzero(row)) for row in near]
        if new == label:
            return label
        label = new


def shingle_hashes(spark, shingles):
    """The engine's own XXH64 (seed 42) of every shingle."""
    rows = spark.createDataFrame([(n, s) for n, s in enumerate(shingles)], "n int, s string")
    return {r.s: r.h % 2**64 for r in rows.select("s", F.xxhash64("s").alias("h")).collect()}


def test_fingerprints_and_groups_equal_brute_force(spark):
    texts = [*edited_texts(21, 220, words=120), "Ünï   ÄÄ B\x0bc\r\nd", "A b", "a\tB"]
    shingles = []
    for text in texts:
        own = split_words(lower(text))
        shingles.append([" ".join(own[n:n + 3]) for n in range(max(1, len(own) - 2))] if own else [])
    hashes = shingle_hashes(spark, sorted({s for own in shingles for s in own}))
    expected = [sum((2 * sum(hashes[s] >> bit & 1 for s in own) > len(own)) << bit for bit in range(64))
                for own in shingles]
    found = simhash.near_duplicates(odd_documents(spark, texts)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == dict(enumerate(expected))
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(groups(expected, 3)))


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "NODE", 100)
    monkeypatch.setattr(simhash, "LEAF", 8)
    pick = random.Random(distance)
    values = {0, 2**64 - 1}
    for center in [pick.getrandbits(64) for _ in range(40)]:
        # Hot families: hundreds of values that differ from one another in a few bits.
        for _ in range(pick.choice([1, 5, 150])):
            values.add(center)
            center ^= sum(1 << bit for bit in pick.sample(range(64), pick.randint(1, distance + 2)))
    values = sorted(values)
    rows = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for link in simhash.near_links(rows, distance).collect():
        a, b = (x % 2**64 for x in link)
        assert 0 < len({a, b}) and a in parent and b in parent
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    assert [values.index(top(v)) for v in values] == groups(values, distance)


def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "A b C d"), (7, "A b C d"), (9, None), (4, "x y z")],
                                 "doc_id long, text string")
    found = sorted(simhash.near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in found] == [(4, 4), (7, 7), (7, 7), (9, 9), (None, 7)]
    assert simhash.near_duplicates(docs.where("false")).count() == 0
