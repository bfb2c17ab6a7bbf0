"""Near duplicates by SimHash: an index of fingerprints in Gray order.

A fingerprint has a bit set where more than half of the hashes of a text's shingles have it.
Similar texts get fingerprints that differ in few bits.

Two fingerprints that differ in ``distance`` bits at most agree on one of ``distance`` + 1
blocks of bits.  Each fingerprint is therefore turned once for every block, so that the block
leads, and every turn is sorted by Gray rank.  Neighbours in that order share most of their
bits.  The index factors them out: runs of fingerprints are leaves, runs of leaves are nodes,
and each keeps a mask of the bits that all below it share, with their values.  Where two
nodes, and then two leaves, already differ in too many shared bits, nothing below them is
compared.

Equal fingerprints are one from the start, so a text that a third of all documents repeat
costs no more than any other.  A task holds two nodes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkscope.llm.components import components
from linkscope.llm.inputs import documents, id_and_text, slices, stored

SHINGLE = 3
DISTANCE = 3
SEED = 42
HASHED_AT_ONCE = 1 << 16
LEAF = 64
NODE = 4096
COMPARED_AT_ONCE = 128


def fingerprint(text: bytes, words: int = SHINGLE) -> int:
    """SimHash of a text in UTF-8; 0 for one without words.

    A-Z count as a-z.  A text of fewer than ``words`` words is one shingle.
    """
    own = text.lower().split()
    if not own:
        return 0
    line = b" ".join(own)
    ends = np.cumsum([len(word) + 1 for word in own]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(own)) - 1
    starts, ends = starts[:len(own) - last].tolist(), ends[last:].tolist()
    set_bits = np.zeros(64, "i8")
    for at in range(0, len(starts), HASHED_AT_ONCE):
        runs = map(slice, starts[at:at + HASHED_AT_ONCE], ends[at:at + HASHED_AT_ONCE])
        hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, runs), repeat(SEED)), "<u8")
        set_bits += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, "i8")
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(text, words) for text in texts], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("i8"))],
                                             names=["doc_id", "fingerprint"])
    return rows


def block_starts(distance: int) -> list[int]:
    """First bits, from the highest, of ``distance`` + 1 blocks of a fingerprint."""
    return [64 * n // (distance + 1) for n in range(distance + 2)]


def gray_rank(value: Column) -> Column:
    """Place of a 64-bit value in the order where neighbours differ in one bit."""
    for step in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, step))
    return value


def _nodes(distance: int):
    """Cut the sorted fingerprints of a partition into nodes of one turn each."""
    starts = block_starts(distance)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        turns, values = np.empty(0, "i4"), np.empty(0, "u8")
        while True:
            batch = next(batches, None)
            if batch is not None:
                turns = np.concatenate([turns, batch.column("turn").to_numpy()])
                values = np.concatenate([values, batch.column("value").to_numpy().view("u8")])
            found, at = [], 0
            while at < len(values):
                end = min(at + NODE, int(np.searchsorted(turns, turns[at], "right")))
                if end == len(values) and batch is not None:
                    break
                own, turn = values[at:end], int(turns[at])
                lead = own[[0, -1]] >> np.uint64(64 - starts[turn + 1] + starts[turn])
                ones = np.bitwise_and.reduce(own)
                same = ~(ones ^ np.bitwise_or.reduce(own))
                found.append((number, turn, *lead.view("i8").tolist(), *np.array([same, ones]).view("i8").tolist(),
                              own.tobytes()))
                number, at = number + 1, end
            turns, values = turns[at:], values[at:]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _NODE_TYPES)],
                                                 names=_NODE_NAMES)
            if batch is None:
                return
    return rows


_NODE_NAMES = ["node", "turn", "first", "last", "shared", "bits", "members"]
_NODE_TYPES = [pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.binary()]


def _leaves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``LEAF`` values, the last one filled up with its last value, and their patterns."""
    rows = np.pad(values, (0, -len(values) % LEAF), "edge").reshape(-1, LEAF)
    ones = np.bitwise_and.reduce(rows, 1)
    return rows, ~(ones ^ np.bitwise_or.reduce(rows, 1)), ones


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as a-b, one for every value but the smallest."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends, label = ends.reshape(2, -1), np.arange(len(values))
    while True:
        new, low = label.copy(), label[ends].min(0)
        for end in ends:
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = label != np.arange(len(values))
    return values[tied], values[label[tied]]


def near_values(a: np.ndarray, b: np.ndarray, distance: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between all values of two nodes, or of one, that are near and share the leading ``block`` bits."""
    (rows, shared, ones), (others, other_shared, other_ones) = _leaves(a), _leaves(b)
    differ = (ones[:, None] ^ other_ones) & shared[:, None] & other_shared
    open_ = (np.bitwise_count(differ) <= distance) & (differ >> np.uint64(64 - block) == 0)
    left, right = np.nonzero(np.triu(open_) if a is b else open_)
    links = np.empty(0, "u8"), np.empty(0, "u8")
    for at in range(0, len(left), COMPARED_AT_ONCE):
        x, y = rows[left[at:at + COMPARED_AT_ONCE]], others[right[at:at + COMPARED_AT_ONCE]]
        bits = np.bitwise_count(x[:, :, None] ^ y[:, None, :])
        pair, i, j = np.nonzero((bits <= distance) & (bits > 0))
        if len(pair):
            links = spanning_links(np.concatenate([links[0], x[pair, i]]), np.concatenate([links[1], y[pair, j]]))
    return links


def _compare(distance: int):
    starts = block_starts(distance)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for turn, members, others in zip(*(batch.column(c) for c in ("turn", "members", "others"))):
                start, end = starts[turn.as_py()], starts[turn.as_py() + 1]
                own = np.frombuffer(members.as_buffer(), "u8")
                other = np.frombuffer(others.as_buffer(), "u8") if others.is_valid else own
                links = near_values(own, other, distance, end - start)
                back = [x >> np.uint64(start) | x << np.uint64(64 - start) if start else x for x in links]
                yield pa.RecordBatch.from_arrays([pa.array(x.view("i8")) for x in back], names=["a", "b"])
    return rows


def near_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``distance`` bits apart."""
    own, starts = F.col("fingerprint"), block_starts(distance)[:-1]
    turned = [F.shiftleft(own, n).bitwiseOR(F.shiftrightunsigned(own, 64 - n)) if n else own for n in starts]
    ordered = fingerprints.select(F.posexplode(F.array(*turned)).alias("turn", "value")) \
        .withColumn("rank", gray_rank(F.col("value"))) \
        .repartitionByRange("turn", "rank").sortWithinPartitions("turn", "rank").select("turn", "value")
    nodes = stored(ordered.mapInArrow(_nodes(distance), "node long, turn int, first long, last long, shared long, "
                                                        "bits long, members binary"), "gray-nodes")
    # Only the blocks at the ends of a node can go on in others.
    ends = nodes.select("turn", F.explode(F.array_distinct(F.array("first", "last"))).alias("block"),
                        "node", "shared", "bits")
    others = ends.select("turn", "block", *(F.col(c).alias(f"other_{c}") for c in ("node", "shared", "bits")))
    pairs = ends.join(others, ["turn", "block"]).where("node < other_node") \
        .where(F.expr("bit_count((bits ^ other_bits) & shared & other_shared)") <= distance).select("node", "other_node")
    met = pairs.join(nodes.select("node", "turn", "members"), "node") \
        .join(nodes.select(F.col("node").alias("other_node"), F.col("members").alias("others")), "other_node") \
        .select("turn", "members", "others")
    alone = nodes.select("turn", "members", F.lit(None).cast("binary").alias("others"))
    return alone.unionByName(met).mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE, distance: int = DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable by links.  Null, empty and blank texts have
    the fingerprint 0 and link like any other.  Repeated rows are returned as often as they
    are given; a row without an id links others, and gets the id of its component.
    """
    found = stored(id_and_text(docs, id_col, text_col).mapInArrow(
        _fingerprints(words), "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_links(distinct.select("fingerprint"), distance))
    tied = distinct.join(groups, distinct["fingerprint"] == groups["node"])
    lowest = tied.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = tied.join(lowest, "component").select("fingerprint", "component_id")
    merged = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(merged, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the whole documents table by fingerprints of three-word shingles, 3 bits apart at most."""
    return near_duplicates(documents(spark, tables_dir))
