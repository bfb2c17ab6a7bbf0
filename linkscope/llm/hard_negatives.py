"""Hard negatives for contrastive training: rows of another label that score almost as high
as an anchor's positives.

Vectors are indexed in a multiway tree of split points.  Each vector goes to the nearest of a
node's split points, and the node stores the range of distances from every split point to
every subtree beside it.  A window of scores is a ring of distances around the anchor; by the
triangle inequality it is also a ring around each split point, and a subtree whose range lies
outside one of these rings is not searched.  Leaves are searched exactly.

The split points come from a sample of at most ``SAMPLE`` vectors, the ranges from all of them.
The tree is as large as the sample allows, whatever the size of the table.  Anchors are
searched in blocks of ``BLOCK``, which each task gets whole; a task keeps only the best rows of
every window, and vectors are never moved for a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.llm.inputs import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
SAMPLE = 4096
FAN = 16
SPLIT_ABOVE = 256
BLOCK = 8192
SCORED_AT_ONCE = 1 << 21
NONE = -np.inf


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as little-endian doubles, one a row."""
    data = np.frombuffer(b"".join(column.to_pylist()), "<f8")
    return data.reshape(len(column), -1) if len(column) else data.reshape(0, 0)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(squares.clip(min=0))


@dataclass
class Node:
    """Split points, the subtree of each, and the ranges [split point, subtree] measured so far."""

    number: int
    points: np.ndarray
    children: list[Node | None]
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        # One more row than split points: the lengths of the subtree's vectors.
        shape = len(self.points) + 1, len(self.points)
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)

    def leaf(self, child: int) -> int:
        return self.number * FAN + child


def grow(sample: np.ndarray, nodes: list[Node]) -> Node:
    """A tree over the sample; its nodes are added to ``nodes`` in the order of their numbers."""
    chosen, nearest = [0], distances(sample[:1], sample)[0]
    while len(chosen) < FAN and nearest.max(initial=0) > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample[chosen[-1:]], sample)[0])
    node = Node(len(nodes), sample[chosen], [None] * len(chosen))
    nodes.append(node)
    if len(chosen) > 1:
        own = distances(node.points, sample).argmin(0)
        for child in range(len(chosen)):
            below = sample[own == child]
            if len(below) > SPLIT_ABOVE:
                node.children[child] = grow(below, nodes)
    return node


def walk(root: Node, vectors: np.ndarray) -> Iterator[tuple[Node, int, np.ndarray, np.ndarray]]:
    """Every node and subtree that vectors go to: which ones, and their distances to all split points."""
    open_ = [(root, np.arange(len(vectors)))]
    while open_:
        node, rows = open_.pop()
        found = distances(node.points, vectors[rows])
        nearest = found.argmin(0)
        for child in np.unique(nearest).tolist():
            own = nearest == child
            yield node, child, rows[own], found[:, own]
            if node.children[child]:
                open_.append((node.children[child], rows[own]))


def open_leaves(root: Node, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, np.ndarray]:
    """For every leaf the anchors that may score from ``low`` to ``high`` with a vector in it."""
    found, squares = {}, (anchors * anchors).sum(1)
    open_ = [(root, np.flatnonzero(low <= high))]
    while open_:
        node, rows = open_.pop()
        to_points = distances(node.points, anchors[rows])
        for child, below in enumerate(node.children):
            shortest, longest = node.low[-1, child], node.high[-1, child]
            if shortest > longest or not len(rows):
                continue
            far = squares[rows] + longest**2 - 2 * low[rows]
            near = np.sqrt((squares[rows] + shortest**2 - 2 * high[rows]).clip(min=0))
            outer = np.sqrt(far.clip(min=0))
            slack = 1e-6 * (1 + outer + to_points)  # more than rounding can add up to
            meets = (node.high[:-1, child, None] >= np.maximum(near - to_points, to_points - outer) - slack) \
                & (node.low[:-1, child, None] <= to_points + outer + slack)
            kept = rows[meets.all(0) & (far >= -1e-6 * squares[rows])]
            if below:
                open_.append((below, kept))
            elif len(kept):
                found[node.leaf(child)] = kept
    return found


class Best:
    """The ``k`` best-scoring ids of every window; of equal scores the smaller id is better."""

    def __init__(self, windows: int, k: int):
        self.k, self.least = k, np.full(windows, NONE)
        self.window, self.score, self.id = np.empty(0, "i8"), np.empty(0), np.empty(0, "i8")

    def add(self, window: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        window, score, id_ = (np.concatenate(x) for x in (
            (self.window, window), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, window))
        window, score, id_ = window[order], score[order], id_[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        self.least[window[place == self.k - 1]] = score[place == self.k - 1]
        kept = place < self.k
        self.window, self.score, self.id = window[kept], score[kept], id_[kept]


@dataclass
class Search:
    """A block of anchors with windows [anchor, n] of scores to search in."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def add(self, best: Best, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score all vectors with the anchors numbered ``rows``."""
        windows = self.low.shape[1]
        step = max(1, SCORED_AT_ONCE // max(1, len(ids)))
        for at in range(0, len(rows), step):
            own = rows[at:at + step]
            scores = self.vectors[own] @ vectors.T
            fits = (self.labels[own][:, None] == labels) == self.same_label
            if self.same_label:
                fits &= self.ids[own][:, None] != ids
            for n in range(windows):
                least = np.maximum(self.low[own, n], best.least[own * windows + n])
                i, j = np.nonzero((scores >= least[:, None]) & (scores <= self.high[own, n][:, None]) & fits)
                if len(i):
                    best.add(own[i] * windows + n, scores[i, j], ids[j])


def whole_vectors(table: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component times ``scale`` and rounded down.

    Rows with a null id or label, a null vector, or any component that is null or not finite
    are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(table[id_col].cast("long").alias("vec_id"), table[label_col].cast("long").alias("label"),
                        table[vector_col].cast("array<double>").alias("vector")) \
        .where("vec_id is not null and label is not null and size(vector) > 0").where(F.forall("vector", finite))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column("vector").offsets.to_numpy()
            values = np.floor(scale * batch.column("vector").values.to_numpy(zero_copy_only=False))
            vectors = [values[a:b].astype("<f8").tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(vectors, pa.binary())],
                                             names=["vec_id", "label", "vector"])

    return rows.mapInArrow(scaled, "vec_id long, label long, vector binary")


class VectorIndex:
    """All vectors sorted by leaf, with the tree that leads to them."""

    def __init__(self, vectors: DataFrame, sample: int = SAMPLE):
        spark = vectors.sparkSession
        vectors = stored(vectors, "vectors")
        drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow().combine_chunks()
        self.sample = drawn.column("vec_id").to_numpy(), drawn.column("label").to_numpy(), matrix(drawn.column("vector"))
        self.nodes: list[Node] = []
        if not len(self.sample[0]):
            self.rows = vectors.withColumn("leaf", F.lit(0))
            return
        root = grow(self.sample[2], self.nodes)
        tree = spark.sparkContext.broadcast(root)

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = np.zeros(batch.num_rows, "i4")
                for node, child, rows, _ in walk(tree.value, matrix(batch.column("vector"))):
                    leaves[rows] = node.leaf(child)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)],
                                                 names=["vec_id", "label", "vector", "leaf"])

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                vectors = matrix(batch.column("vector"))
                lengths = np.sqrt((vectors * vectors).sum(1))
                for node, child, rows, far in walk(tree.value, vectors):
                    far = np.vstack([far, lengths[rows]])
                    low, high = found.get((node.number, child), (far[:, 0], far[:, 0]))
                    found[node.number, child] = np.minimum(low, far.min(1)), np.maximum(high, far.max(1))
            rows = [(n, child, at, float(x), float(y)) for (n, child), (low, high) in found.items()
                    for at, (x, y) in enumerate(zip(low, high))]
            types = (pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["node", "child", "point", "low", "high"])

        self.rows = stored(vectors.mapInArrow(placed, "vec_id long, label long, vector binary, leaf int")
                           .repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id"), "leaves")
        ranges = vectors.mapInArrow(measured, "node int, child int, point int, low double, high double") \
            .groupBy("node", "child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        for r in ranges.collect():
            self.nodes[r.node].low[r.point, r.child], self.nodes[r.node].high[r.point, r.child] = r.low, r.high

    def sampled_least(self, search: Search) -> np.ndarray:
        """The k-th best score of every window among the sample: no better row than that can be missed."""
        best = Best(search.low.size, search.k)
        search.add(best, np.arange(len(search.ids)), *self.sample)
        return np.maximum(search.low, best.least.reshape(search.low.shape))

    def best(self, search: Search) -> DataFrame:
        """``anchor_id``, ``place`` (the window's), ``rank``, ``score``, ``vec_id``: the k best rows of every window."""
        search.low = self.sampled_least(search)
        leaves = open_leaves(self.nodes[0], search.vectors, search.low.min(1), search.high.max(1))
        sent = self.rows.sparkSession.sparkContext.broadcast((search, leaves))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search, leaves = sent.value
            best = Best(search.low.size, search.k)
            for batch in batches:
                leaf = batch.column("leaf").to_numpy()
                heads = np.flatnonzero(np.diff(leaf, prepend=-1))
                for at, end in zip(heads, [*heads[1:], len(leaf)]):
                    rows = leaves.get(int(leaf[at]))
                    if rows is not None:
                        own = batch.slice(at, end - at)
                        search.add(best, rows, own.column("vec_id").to_numpy(), own.column("label").to_numpy(),
                                   matrix(own.column("vector")))
            anchor, place = np.divmod(best.window, search.low.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(search.ids[anchor]), pa.array(place.astype("i4")), pa.array(best.score.astype("i8")),
                 pa.array(best.id)], names=["anchor_id", "place", "score", "vec_id"])

        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return self.rows.where(F.col("leaf").isin(list(leaves))) \
            .mapInArrow(found, "anchor_id long, place int, score long, vec_id long") \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k)


def mine_hard_negatives(table: DataFrame, is_anchor: str, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Scores are inner products of the scaled vectors, exact as long as they stay below 2^53.
    ``is_anchor`` is a condition on ``vec_id`` and ``label``.  An anchor's positives are its best
    rows of the same label.  Negatives are the best rows of other labels that score no more than
    the positive and at least ``least_percent`` of it; of equal scores the smaller id comes first.

    Rows with a null anywhere or a component that is not finite take no part.  An anchor that
    stands in several rows is searched once; other repeated rows count each time.  All vectors
    must have the same length.
    """
    spark = table.sparkSession
    index = VectorIndex(whole_vectors(table, id_col, label_col, vector_col, scale))
    anchors = index.rows.where(is_anchor).groupBy("vec_id").agg(F.min_by("label", "leaf").alias("label"),
                                                                F.min_by("vector", "leaf").alias("vector"))
    blocks = -(-anchors.count() // BLOCK)
    anchors = stored(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, 2 * blocks)))), "anchors")
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")
    for block in range(2 * blocks):
        own = anchors.where(F.col("block") == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels, vectors = own.column("vec_id").to_numpy(), own.column("label").to_numpy(), matrix(own.column("vector"))
        every = np.full((len(ids), 1), np.inf)
        found = stored(index.best(Search(ids, labels, vectors, -every, every, True, positives))
                       .select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"),
                               F.col("score").alias("positive_score")), "positives")
        high = np.full((len(ids), positives), NONE)
        row_of = {int(x): n for n, x in enumerate(ids)}
        for r in found.toLocalIterator():
            high[row_of[r.anchor_id], r.positive - 1] = r.positive_score
        low = np.where(high >= 0, np.ceil(high.clip(min=0) * least_percent / 100), np.inf)
        best = index.best(Search(ids, labels, vectors, low, high, False, negatives))
        result = result.unionByName(stored(
            best.withColumn("positive", F.col("place") + 1).join(found, ["anchor_id", "positive"]).select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score")), "hard-negatives"))
    return result
