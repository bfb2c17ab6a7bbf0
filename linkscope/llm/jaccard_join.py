"""Exact similarity join of documents on their word shingles, by a token-group matrix.

Two sets whose Jaccard similarity reaches the threshold differ in few shingles.  The hash
range is therefore cut into one part more than they can differ in, so similar sets agree on
a whole part; the content of a part is a *token* of the document.

1. Documents with equal sets are one from here on.
2. Each document is compared with the most central document of every token it shares (the
   *leader*, whose tokens most others have), and links make groups.
3. What is left is near the same leader, but not in one group.  Two such documents can only
   be similar if they differ from the leader in the same shingles, and in how many is known
   from their distances to it.  The matrix holds these differences, the rarest first and no
   more of them than are needed to meet; only members of different groups that have one in
   common, and enough others after it to reach the needed overlap, are compared.

A family of thousands of near copies costs about one comparison each, whether they link or
lie just below the threshold, and no similar pair between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.components import components
from linkscope.llm.inputs import documents, id_and_text, slices, stored
from linkscope.llm.repeated_keys import repeated_members
from linkscope.llm.words import LOWER, Words, mix
from linkscope.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

SHINGLE = 3
PERCENT = 90
SLICE = 1 << 18
MOST_DEALS = 64
LARGE_FAMILY = 64
FAMILY_SAMPLE = 16


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and where each text's begin.

    A text of fewer words is one shingle; a text without words has none.
    """
    found = Words.of(column, LOWER)
    hashes, first = found.sequences(words)
    text = found.text_of_word()[first]
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        own = np.array([np.bitwise_xor.reduce(mix(found.hashes[a:a + n] + np.arange(n, dtype="u8")))
                        for a, n in zip(found.firsts[short], counts[short])], "u8")
        hashes, text = np.concatenate([hashes, mix(own)]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(column) + 1))


def size_classes(percent: int) -> np.ndarray:
    """Lower bounds of set sizes that share a number of parts."""
    bounds = [1, -(-percent // (100 - percent)) if percent < 100 else 1 << 40]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 4 // 3))
    return np.array(bounds)


def spare_parts(percent: int) -> float:
    """Share of parts to add, so that few sets have more empty parts than were added."""
    size, spare = 0.75 * percent / (100 - percent), 0.01
    while 1.4 * (1 + spare) * np.exp(-size / (1 + spare)) > spare:
        spare += 0.01
    return spare


def part_tokens(hashes: np.ndarray, firsts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(token, set number) of all sets; similar sets that are not equal share a token.

    A set takes part in the class of its own size and in those of smaller partners.  Parts
    may be empty, so there are some to spare.  A set with more empty parts than that is
    dealt out again by other hashes, as is any partner that agrees with it on empty parts
    alone.
    """
    sizes, bounds = np.diff(firsts), size_classes(percent)
    least = -(-sizes * percent // 100)
    own = np.searchsorted(bounds, sizes, "right") - 1
    lowest = np.searchsorted(bounds, least, "right") - 1
    tokens, sets, spare = [], [], spare_parts(percent)
    for lower in range(int((own - lowest).max(initial=0)) + 1):
        chosen = np.flatnonzero((own - lower >= lowest) & (own - lower >= 1))
        level, dealt = own[chosen] - lower, 0
        while len(chosen):
            needed = (bounds[level + 1] - 1) * (100 - percent) // percent + 1
            parts = needed + np.ceil(spare * needed).astype("i8")
            counts = sizes[chosen]
            number = np.repeat(np.arange(len(chosen)), counts)
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            values = hashes[firsts[chosen][number] + at]
            if dealt:
                values = mix(values + np.uint64(dealt))
            part = ((values >> np.uint64(32)) * parts[number].astype("u8") >> np.uint64(32)).astype("i8")
            starts = np.cumsum(parts) - parts
            key = starts[number] + part
            if dealt:
                order = np.argsort(key, kind="stable")
                key, values = key[order], values[order]
            head = np.flatnonzero(np.diff(key, prepend=-1))
            key = key[head]
            owner = np.searchsorted(starts, key, "right") - 1
            label = (level[owner] << 40 | (key - starts[owner])).astype("u8") + (np.uint64(dealt) << np.uint64(56))
            tokens.append(mix(np.add.reduceat(mix(values), head) + mix(label)))
            sets.append(chosen[owner])
            again = np.bincount(owner, minlength=len(chosen)) < needed
            chosen, level, dealt = chosen[again], level[again], dealt + 1
            if dealt == MOST_DEALS:
                tokens.append(mix(level.astype("u8")))
                sets.append(chosen)
                break
    if not tokens:
        return np.empty(0, "u8"), np.empty(0, "i8")
    return np.concatenate(tokens), np.concatenate(sets)


def _describe(words: int):
    """Per document the size of its set and a digest of the set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            hashes, firsts = shingle_sets(batch.column("text"), words)
            sums = np.zeros((2, len(hashes) + 1), "u8")
            np.cumsum(mix(hashes), out=sums[0, 1:])
            np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)), out=sums[1, 1:])
            digest = [pa.array((s[firsts[1:]] - s[firsts[:-1]]).view("i8")) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(firsts)), *digest],
                names=["doc_id", "n_shingles", "digest", "digest2"])
    return rows


def _tokens(words: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            tokens, sets = part_tokens(*shingle_sets(batch.column("text"), words), percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.view("i8")), batch.column("doc_id").take(pa.array(sets))],
                names=["token", "doc_id"])
    return rows


def _sets(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            hashes, firsts = shingle_sets(batch.column("text"), words)
            found = [hashes[a:b].tobytes() for a, b in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())],
                                             names=["doc_id", "shingles"])
    return rows


def _inside(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which values of ``a`` are in ``b``; both are ascending and not empty."""
    return b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for pair in zip(batch.column("shingles"), batch.column("other_shingles")):
        yield tuple(np.frombuffer(x.as_buffer(), "u8") for x in pair)


def _similar(percent: int):
    """Keep the pairs whose sets reach the similarity."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            keep = []
            for a, b in _pairs(batch):
                shared = int(_inside(a, b).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["doc_id", "other_id"]).filter(pa.array(keep, pa.bool_()))
    return rows


def _common_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per leader the shingles that several of the given sets have, from the rarest on.

    Sets of one leader follow each other, so that a task holds no more than one family.
    """
    def common(leader: int, sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        shingles, counts = shingles[counts > 1], counts[counts > 1]
        return pa.RecordBatch.from_arrays(
            [pa.array([leader], pa.int64()), pa.array([shingles[np.argsort(counts, kind="stable")]], pa.list_(pa.int64()))],
            names=["other_id", "common"])

    leader, sets = None, []
    for batch in batches:
        for other_id, own in zip(batch.column("other_id").to_pylist(), batch.column("shingles")):
            if other_id != leader and sets:
                yield common(leader, sets)
                sets = []
            leader = other_id
            sets.append(np.frombuffer(own.as_buffer(), "i8"))
    if sets:
        yield common(leader, sets)


def leading_differences(own: np.ndarray, leader: np.ndarray, percent: int,
                        common: np.ndarray | None = None) -> tuple[bool, int, int, np.ndarray]:
    """Whether a set links to its leader, their distance, and the differences to look up.

    Let a and b be the distances of two similar sets to their leader, and m the most that
    similar sets can differ in.  They share at least (a + b - m) / 2 differences, so if both
    list theirs in one order, the first few of each already have one in common.  Rare ones
    come first: shingles that the leader lacks, then its own, and last those that are
    ``common`` around this leader, from the rarest on.  Any order finds all pairs; a good one
    compares few others.  The third value says how many of
    the list count where the set is the closer one of a pair; the whole list counts where it
    is the farther one.  A linked set is always the closer one, as two linked sets need no
    comparison.
    """
    known = _inside(own, leader)
    shared = int(known.sum())
    differences = np.concatenate([own[~known], leader[~_inside(leader, own)]])
    distance = len(differences)
    if common is not None and len(common):
        by_value = np.argsort(common)
        at = by_value[np.searchsorted(common, differences, sorter=by_value).clip(max=len(common) - 1)]
        differences = differences[np.argsort(np.where(common[at] == differences, at, -1), kind="stable")]
    if 100 * shared >= percent * (len(own) + len(leader) - shared):
        least = (distance * (100 + percent) - (100 - percent) * (len(own) - len(leader))) // (2 * (100 + percent))
        return True, distance, distance - least, differences[:distance - least]
    most = len(own) * (100 - percent) // percent
    return False, distance, most // 2 + 1, differences[:most + 1]


def _to_leader(percent: int):
    """Compare documents with their leaders; list differences where a leader has several."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            common = (x.values.to_numpy().view("u8") if x.is_valid else None for x in batch.column("common"))
            found = [leading_differences(*pair, percent, x) for pair, x in zip(_pairs(batch), common)]
            linked, distance, closer, listed = zip(*found)
            listed = [x if n > 1 else x[:0] for x, n in zip(listed, batch.column("partners").to_pylist())]
            bounds = np.cumsum([0, *map(len, listed)]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("other_id"), pa.array(linked), pa.array(distance, pa.int32()),
                 pa.array(closer, pa.int32()), pa.ListArray.from_arrays(bounds, np.concatenate(listed).view("i8"))],
                names=["doc_id", "other_id", "linked", "distance", "closer", "differences"])
    return rows


def similar_documents(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest id reachable by links.  A null,
    empty or blank text has no shingles and stays alone.  Repeated rows are returned as
    often as they are given.
    """
    docs = id_and_text(docs, id_col, text_col)
    described = stored(docs.mapInArrow(
        _describe(words), "doc_id long, n_shingles long, digest long, digest2 long"), "sets")
    key = ["n_shingles", "digest", "digest2"]
    firsts = stored(described.where("n_shingles > 0").groupBy(*key)
                    .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "equal-sets")
    copies = described.join(firsts.where("copies > 1"), key).where("doc_id != first_id").select("doc_id")
    links = _links(docs, stored(copies, "copies"), words, percent)
    groups = components(links)
    merged = firsts.join(groups, firsts["first_id"] == groups["node"], "left") \
        .select(*key, F.coalesce("component", "first_id").alias("component_id"))
    return described.join(merged, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(docs: DataFrame, copies: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all similar documents but the ``copies``, whose sets others have."""
    members = stored(repeated_members(docs, _tokens(words, percent), "token")
                     .join(broadcast_if_small(copies), "doc_id", "left_anti"), "holders")
    shared = stored(members.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1"), "shared")
    members = stored(members.join(shared.select("token"), "token"), "members")
    alike = stored(members.select("doc_id").distinct(), "alike")
    sets = stored(docs.join(broadcast_if_small(alike), "doc_id", "left_semi")
                  .mapInArrow(_sets(words), "doc_id long, shingles binary"), "shingles")

    def with_sets(pairs: DataFrame) -> DataFrame:
        """Stored pairs with the sets of both; only the sets of pairs move, if the pairs are few."""
        few = F.broadcast if pairs.count() <= MAX_BROADCAST_ROWS else lambda df: df
        other = sets.select(F.col("doc_id").alias("other_id"), F.col("shingles").alias("other_shingles")) \
            .join(few(pairs.select("other_id").distinct()), "other_id", "left_semi")
        return sets.join(few(pairs), "doc_id").join(other, "other_id")

    central = members.join(shared, "token").groupBy("doc_id").agg(F.sum("holders").alias("weight"))
    leaders = members.join(central, "doc_id").groupBy("token").agg(
        F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("other_id"))
    followers = stored(members.join(leaders, "token").where("doc_id != other_id")
                       .select("doc_id", "other_id").distinct(), "followers")
    partners = followers.groupBy("other_id").agg(F.count("*").alias("partners"))
    followers = stored(followers.join(partners, "other_id"), "partners")
    # A few members of each large family show which shingles are common in it.
    sample = followers.where(F.col("partners") >= LARGE_FAMILY) \
        .where(F.pmod(F.xxhash64("doc_id", "other_id"), "partners") < FAMILY_SAMPLE)
    common = sets.join(broadcast_if_small(sample), "doc_id").select("other_id", "shingles") \
        .repartition("other_id").sortWithinPartitions("other_id") \
        .mapInArrow(_common_shingles, "other_id long, common array<long>")
    near = stored(with_sets(followers).join(stored(common, "common"), "other_id", "left")
                  .select("doc_id", "other_id", "partners", "shingles", "other_shingles", "common")
                  .mapInArrow(_to_leader(percent), "doc_id long, other_id long, linked boolean, distance int, "
                                                   "closer int, differences array<long>"), "near")
    links = near.where("linked").select("doc_id", "other_id")
    groups = components(links)
    matrix = near.join(groups, near["doc_id"] == groups["node"], "left").select(
        F.col("other_id").alias("leader"), "doc_id", F.coalesce("component", "doc_id").alias("group"),
        "linked", "distance", "closer", F.posexplode("differences").alias("place", "difference"))
    key = ["leader", "difference"]
    between = matrix.groupBy(*key).agg(F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low < high").select(*key)
    queries = stored(matrix.join(between, key), "queries")
    opened = queries.where("place < closer").select(
        *key, F.col("doc_id").alias("other_id"), F.col("group").alias("other_group"),
        F.col("linked").alias("other_linked"), F.col("distance").alias("other_distance"),
        F.col("place").alias("other_place"))
    # From their first common difference on, two similar sets have enough left to share.
    enough = ("2 * least(distance - place, other_distance - other_place)"
              " >= distance + other_distance - 2 * closer + 1")
    pairs = queries.where("not linked").join(opened, key) \
        .where("group != other_group and (other_linked or other_distance <= distance)").where(enough) \
        .select(F.least("doc_id", "other_id").alias("doc_id"), F.greatest("doc_id", "other_id").alias("other_id")) \
        .distinct()
    found = with_sets(stored(pairs, "pairs")).select("doc_id", "other_id", "shingles", "other_shingles") \
        .mapInArrow(_similar(percent), "doc_id long, other_id long")
    return links.unionByName(stored(found, "links"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the whole documents table: three-word shingles, similarity of 0.9 or more."""
    return similar_documents(documents(spark, tables_dir))
