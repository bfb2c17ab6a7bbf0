"""Exact, line and passage deduplication and the similarity join against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from linkscope.llm import exact_dedup, jaccard_join, line_dedup, substring_dedup
from linkscope.llm.repeated_keys import _narrow, _widened
from llm_rows import edited_texts, odd_documents, split_words


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digits", [64, 1])
def test_exact_copies_keep_the_largest_id(spark, scratch, digits):
    texts = [None, "", "A b", "a B", "Ä", "ä", "a b ", "x" * 50_000, "a b"]
    docs = odd_documents(spark, texts)
    for part in (docs.where("doc_id < 4"), docs.where("doc_id >= 4")):
        part.coalesce(1).write.mode("append").parquet(scratch + "/docs")
    seen = exact_dedup.remember_texts(spark, scratch + "/docs", scratch + "/state", digits, files_per_batch=1)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text)].append(i)
    expected = {(i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest())
                for text, own in groups.items() for i in own}
    assert {tuple(r) for r in exact_dedup.mark_copies(docs, seen, digits).collect()} == expected


def test_the_state_goes_on_with_new_files(spark, scratch):
    docs = odd_documents(spark, ["a", "b"])
    docs.write.parquet(scratch + "/docs")
    exact_dedup.remember_texts(spark, scratch + "/docs", scratch + "/state")
    docs.selectExpr("doc_id + 10 as doc_id", "text").where("text = 'a'").write.mode("append").parquet(scratch + "/docs")
    seen = exact_dedup.remember_texts(spark, scratch + "/docs", scratch + "/state")
    assert {(r.keep_id, r.copies) for r in seen.collect()} == {(10, 2), (1, 1)}


@pytest.mark.parametrize("percent", [90, 80, 55])
def test_similar_sets_list_a_common_difference_from_their_leader(percent):
    pick, several = random.Random(percent), 0
    for _ in range(150):
        leader = set(pick.sample(range(200), pick.randint(5, 60)))
        family, common = [], np.array(pick.sample(range(215), pick.choice([0, 40])), "u8")
        for _ in range(25):
            own = set(pick.choice([leader, *(member[0] for member in family)]))
            for _ in range(pick.randint(0, 4)):
                own.discard(pick.choice(sorted(leader)))
                own |= {pick.randrange(200, 215)} if pick.random() < 0.8 else set()
            own = own or {0}
            listed = jaccard_join.leading_differences(
                *(np.array(sorted(x), "u8") for x in (own, leader)), percent, common)
            family.append((own, *listed))
        for own, linked, distance, half, listed in family:
            for other, other_linked, other_distance, closer, other_listed in family:
                similar = 100 * len(own & other) >= percent * len(own | other) and own != other
                if similar and not linked and (other_linked or other_distance <= distance):
                    several += 1
                    places = {x: n for n, x in enumerate(other_listed[:closer].tolist())}
                    left = [min(distance - n, other_distance - places[x])
                            for n, x in enumerate(listed.tolist()) if x in places]
                    assert left and 2 * max(left) >= distance + other_distance - 2 * half + 1
    assert several > 100


def test_common_shingles_take_one_row_a_family():
    families = {5: [[1, 2, 3], [2, 3, 4], [3, 9]], 7: [[1], [2]]}
    rows = [(leader, np.array(x, "i8").tobytes()) for leader, sets in families.items() for x in sets]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), (pa.int64(), pa.binary()))],
                                          names=["other_id", "shingles"]) for part in (rows[:2], rows[2:])]
    found = [row for batch in jaccard_join._common_shingles(iter(batches)) for row in batch.to_pylist()]
    assert found == [{"other_id": 5, "common": [2, 3]}, {"other_id": 7, "common": []}]


@pytest.mark.parametrize("words, percent", [(3, 90), (1, 80)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    texts = edited_texts(6, 250)
    sets = []
    for text in texts:
        own = split_words(lower(text))
        sets.append({tuple(own[n:n + words]) for n in range(max(1, len(own) - words + 1))} if own else set())
    parent = list(range(len(sets)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    found = jaccard_join.similar_documents(odd_documents(spark, texts), words, percent)
    assert {tuple(r) for r in found.collect()} == {(i, len(s), top(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("window", [4, 13])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "SPREAD", 20)
    texts = edited_texts(7, 200)
    first, expected = {}, {}
    for i, text in enumerate(texts):
        own = split_words(text)
        for n in range(len(own) - window + 1):
            first.setdefault(tuple(own[n:n + window]), i)
        gone = [False] * len(own)
        for n in range(len(own) - window + 1):
            if first[tuple(own[n:n + window])] < i:
                gone[n:n + window] = [True] * window
        expected[i] = (len(own), sum(gone), [w for w, g in zip(own, gone) if not g])
    found = substring_dedup.remove_repeats(odd_documents(spark, texts), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, split_words(r.text)) for r in found} == expected
    assert substring_dedup.remove_repeats(odd_documents(spark, texts).where("false"), window).count() == 0


def one_word_apart(a, b):
    a, b = sorted((a, b), key=len)
    same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_repeated_lines_equal_brute_force(spark):
    texts, least = edited_texts(8, 200, line=8), 7
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            own = split_words(line)
            near = any(own == x or (max(len(own), len(x)) >= least and (min(len(own), len(x)) >= least
                                    or len(own) != len(x)) and one_word_apart(own, x)) for x in seen)
            if own:
                seen.append(own)
            if not own or not near:
                kept.append(line)
        expected[i] = "\n".join(kept)
    found = line_dedup.remove_repeated_lines(odd_documents(spark, texts), least).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_lines_of_rows_with_null_and_repeated_ids(spark):
    line = "one line of quite a few words that stands in several texts"
    rows = [(None, line), (4, line), (4, "a line\nof its own"), (4, None), (2, "b\n" + line.replace("quite", "only")), (None, "b")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_removed) for r in found), key=str) == sorted([
        (None, "", 1, 1), (4, "", 1, 1), (4, "a line\nof its own", 2, 0), (4, "", 1, 0), (2, rows[4][1], 2, 0),
        (None, "", 1, 1)], key=str)
    empty = spark.createDataFrame([], "doc_id long, text string, row int")
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_row_numbers_travel_in_few_bytes():
    numbers = np.array([(part << 33) + row for part in range(50) for row in range(900)])
    low, span, packed = _narrow(numbers)
    assert len(packed) == 2 * len(numbers)
    assert _widened(low, span, packed, len(numbers)).tolist() == numbers.tolist()
    for odd in ([-2**63, 2**63 - 1, 0, -1], [7], [-5, -3], [(1 << 33) - 1, 1 << 33]):
        assert _widened(*_narrow(np.array(odd)), len(odd)).tolist() == odd
