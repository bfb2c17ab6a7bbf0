"""Hard negatives against brute force, and the ranges that rule out leaves."""

import math
import random

import pytest

from linkscope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, leaf string"


def made_up_vectors(seed, count, size=5):
    """Invented vectors in tight groups, with repeated vectors and odd rows."""
    pick = random.Random(seed)
    centers = [[pick.gauss(0, 0.4) for _ in range(size)] for _ in range(12)]
    rows = [(1000, None, 1), (1001, [0.5] * size, None), (1002, [0.5, None] + [0.1] * (size - 2), 1),
            (1003, [float("nan")] * size, 1), (1004, [float("-inf")] * size, 2), (None, [0.5] * size, 1),
            (1005, [0.0] * size, 1)]
    for i in range(count):
        center = pick.choice(centers)
        spread = pick.choice([0, 0.02, 0.1])
        rows.append((i, [x + pick.gauss(0, spread) for x in center], pick.randrange(4)))
    return rows


def brute_force(rows, every):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None and label is not None
              and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, v, label in usable:
        if i % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            found |= {(i, positive, n + 1, r[1], -score, -r[0]) for n, r in enumerate(near)}
    return found


@pytest.mark.parametrize("sample, split", [(300, 20), (40, 1000), (1, 10)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, sample, split):
    monkeypatch.setattr(hard_negatives, "SPLIT_ABOVE", split)
    monkeypatch.setattr(hard_negatives, "BLOCK", 30)
    monkeypatch.setattr(hard_negatives.VectorIndex.__init__, "__defaults__", (sample,))
    rows = made_up_vectors(sample, 600)
    table = spark.createDataFrame([(i, v, label, "x", None) for i, v, label in rows], SCHEMA)
    # Rounded to the stored precision first, as the table holds single-precision numbers.
    stored = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = hard_negatives.mine_hard_negatives(table, "vec_id % 10 = 0").collect()
    expected = brute_force(stored, 10)
    assert len(expected) > 200 and len(found) == len(expected)
    assert {tuple(r) for r in found} == expected
    assert hard_negatives.mine_hard_negatives(table.where("false"), "true").count() == 0


def test_leaves_out_of_reach_are_not_searched(spark):
    rows = made_up_vectors(9, 3000)
    table = spark.createDataFrame([(i, v, label, "x", None) for i, v, label in rows], SCHEMA)
    index = hard_negatives.VectorIndex(hard_negatives.whole_vectors(table, "vec_id", "label", "embedding", 256), 1000)
    vectors = index.sample[2][:50]
    squares = (vectors * vectors).sum(1)
    leaves = hard_negatives.open_leaves(index.nodes[0], vectors, squares, squares * 1.1)
    total = index.rows.select("leaf").distinct().count()
    assert total > 15 and sum(map(len, leaves.values())) < 0.7 * total * 50
