"""Link-ranking operators on small graphs whose values are exact in binary."""

from pyspark.sql import functions as F

from linkscope.operators import graph

G1_EDGES = [(1, 2), (1, 2), (1, 3), (1, 5), (2, 2), (2, 3), (3, 1), (4, 3), (4, 6)]
# Host names made up for the tests.
G1_LABELS = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (6, "f"), (7, "g")]


def edges(spark, rows):
    return spark.createDataFrame(rows, "src BIGINT, dst BIGINT")


def labels(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, host STRING")


def test_transition_matrix_weights(spark):
    m = graph.transition_matrix(edges(spark, G1_EDGES)).collect()
    assert len(m) == 9
    weights = {r.src: r.weight for r in m}
    assert weights == {1: 0.25, 2: 0.5, 3: 1.0, 4: 0.5}


def test_power_iteration_rounds(spark):
    m = graph.transition_matrix(edges(spark, G1_EDGES))
    x0 = graph.initial_vector(m)
    assert {r.id for r in x0.collect()} == {1, 2, 3, 5, 6}
    one = {r.id: r.value for r in graph.multiply(m, x0).collect()}
    assert one == {1: 1.0, 2: 1.0, 3: 0.75, 5: 0.25, 6: 0.0}
    ten = {r.id: r.value for r in graph.power_iteration(m, x0, 10).collect()}
    assert ten == {1: 0.4130859375, 2: 0.4921875, 3: 0.3798828125, 5: 0.1123046875, 6: 0.0}
    zero = {r.id: r.value for r in graph.power_iteration(m, x0, 0).collect()}
    assert zero == {1: 1.0, 2: 1.0, 3: 1.0, 5: 1.0, 6: 1.0}


def test_label_and_sort(spark):
    m = graph.transition_matrix(edges(spark, G1_EDGES))
    x = graph.power_iteration(m, graph.initial_vector(m), 10)
    labelled = graph.label_ranks(x, graph.dedupe_labels(labels(spark, G1_LABELS)))
    rows = labelled.collect()
    assert len(rows) == 7
    assert {(r.rank, r.url) for r in rows if r.rank is None or r.url is None} == {
        (None, "d"), (None, "g"), (0.1123046875, None)}
    ranked = graph.sort_ranks(graph.drop_unranked(labelled)).collect()
    assert [(r.rank, r.url) for r in ranked] == [
        (0.0, "f"), (0.3798828125, "c"), (0.4130859375, "a"), (0.4921875, "b")]
    relabelled = graph.dedupe_labels(labels(spark, G1_LABELS + [(1, "z")]))
    ranked = graph.sort_ranks(graph.drop_unranked(graph.label_ranks(x, relabelled))).collect()
    assert [r.url for r in ranked] == ["f", "c", "z", "b"]


def test_out_degree_cutoff(spark):
    rows = [(1, d) for d in range(10, 1010)] + [(2, d) for d in range(10, 1011)] + [(3, 2)]
    m = graph.transition_matrix(edges(spark, rows))
    assert m.count() == 1001
    assert m.where(F.col("src") == 2).count() == 0
    assert {r.weight for r in m.where(F.col("src") == 1).collect()} == {0.001}
    ids = {r.id for r in graph.initial_vector(m).collect()}
    assert 2 in ids and not ({1, 3, 1010} & ids)


def test_repeated_and_missing_vector_ids(spark):
    m = spark.createDataFrame([(1, 7, 0.5), (1, 8, 2.0), (2, 9, 1.0)],
                              "dst BIGINT, src BIGINT, weight DOUBLE")
    v = spark.createDataFrame([(7, 1.0), (7, 3.0), (8, -0.5), (5, 9.0)], "id BIGINT, value DOUBLE")
    products = sorted((r.id, r.value) for r in graph.partial_products(m, v).collect())
    assert products == [(1, -1.0), (1, 2.0), (2, 0.0)]
    assert sorted((r.id, r.value) for r in graph.multiply(m, v).collect()) == [(1, 1.0), (2, 0.0)]


def test_columns_sum_to_one_and_rank_never_grows(spark):
    rows = [(s, (s * 7 + k) % 40) for s in range(40) for k in range(s % 5 + 1)] + [(0, 0)] * 3
    e = edges(spark, rows)
    m = graph.transition_matrix(e, max_out_degree=4)
    sums = m.groupBy("src").agg(F.sum("weight").alias("w")).collect()
    assert all(abs(r.w - 1.0) < 1e-12 for r in sums)
    x = graph.initial_vector(m)
    total = x.agg(F.sum("value")).first()[0]
    for _ in range(4):
        x = graph.multiply(m, x)
        new_total = x.agg(F.sum("value")).first()[0]
        assert new_total <= total + 1e-9
        total = new_total


def test_more_links_make_more_tasks_not_larger_ones(spark, monkeypatch):
    links = edges(spark, [(n, n * 7 % 100) for n in range(300)])
    few = graph.transition_matrix(links)
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 25)
    many = graph.transition_matrix(links)
    assert many.rdd.getNumPartitions() == 12
    assert graph._by_source(few).rdd.getNumPartitions() == 12
    assert sorted(many.collect()) == sorted(few.collect())


def test_related_hosts_in_turns_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(graph, "PAIRS_AT_ONCE", 40)
    rows = [(src, (src * 7 + n * n) % 13) for src in range(20) for n in range(5)]
    linkers = {dst: {s for s, d in rows if d == dst} for _, dst in rows}
    expected = set()
    for one, own in linkers.items():
        best = sorted((-len(own & other) / len(own | other), related, len(own & other))
                      for related, other in linkers.items() if related != one and own & other)[:3]
        expected |= {(one, n + 1, related, shared, -minus) for n, (minus, related, shared) in enumerate(best)}
    found = graph.related_hosts(edges(spark, rows), k=3)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    turns = {path.rsplit("/", 2)[1] for path in found.inputFiles()}
    assert len(turns) > 3


def test_changed_ranks_deal_out_the_matrix_once_for_all_rounds(spark, monkeypatch):
    used, products = [], graph.partial_products_of
    monkeypatch.setattr(graph, "partial_products_of",
                        lambda matrix, vector: used.append((matrix, matrix.is_cached)) or products(matrix, vector))
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long")
    added = spark.createDataFrame([(1, 3)], "src long, dst long")
    start = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0)], "id long, value double")
    changes = graph.changed_ranks(graph.transition_matrix(links), links.unionByName(added), added, 1000, lambda k: start, 2, 0.0)
    assert {r["id"]: r["change"] for r in changes.collect() if r["change"]} == {1: 0.5, 2: -0.5}
    assert len({id(matrix) for matrix, _ in used}) == 2 and all(cached for _, cached in used)
