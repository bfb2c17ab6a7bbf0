"""Finding the 64-bit keys that occur more than once among very many."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHARDS = 1024
DEALT_KEYS = 1 << 18


def repeated_keys(docs: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                  name: str) -> DataFrame:
    """``name`` and ``holders`` (its number) for every key that ``keys_of`` gives at least twice.

    The first column of the batches of ``keys_of`` holds the keys.  They travel as packed
    arrays, each key once per batch with its count, dealt out by their leading bits.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in keys_of(batches):
            keys, counts = np.unique(batch.column(0).to_numpy().view("u8"), return_counts=True)
            bounds = np.searchsorted(keys, np.arange(SHARDS, dtype="u8") << np.uint64(54)).tolist() + [len(keys)]
            counts = counts.astype("u4")
            rows = [(n, keys[a:b].tobytes(), counts[a:b].tobytes())
                    for n, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    names=["shard", "keys", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()) for batch in batches]
        keys = np.frombuffer(b"".join(x for k, _ in parts for x in k), "u8")
        counts = np.frombuffer(b"".join(x for _, c in parts for x in c), "u4")
        if not len(keys):
            return
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        holders = np.add.reduceat(counts[order].astype("i8"), heads)
        found = holders > 1
        yield pa.RecordBatch.from_arrays([pa.array(keys[heads][found].view("i8")), pa.array(holders[found])],
                                         names=[name, "holders"])

    return docs.mapInArrow(dealt, "shard int, keys binary, counts binary").repartition("shard") \
        .mapInArrow(summed, f"{name} long, holders long")


def _narrow(values: np.ndarray) -> tuple[int, int, bytes]:
    """Whole numbers as offsets from the smallest, in as few bytes each as hold them all.

    Numbers that Spark gives to rows leave a gap of up to 2^33 after each partition.  An offset
    counts ``span`` numbers for a partition instead.
    """
    high, rest = values >> 33, values & ((1 << 33) - 1)
    first, low = int(high.min()), int(rest.min())
    span = int(rest.max()) - low + 1
    offsets = (high - first).astype("u8") * np.uint64(span) + (rest - low).astype("u8")
    size = next(size for size in (1, 2, 4, 8) if size == 8 or int(offsets.max()) < 1 << 8 * size)
    return (first << 33) + low, span, offsets.astype(f"<u{size}").tobytes()


def _widened(low: int, span: int, offsets: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``_narrow`` packed."""
    high, rest = np.divmod(np.frombuffer(offsets, f"<u{len(offsets) // count}").astype("u8"), np.uint64(span))
    return (high.astype("i8") << 33) + rest.astype("i8") + low


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and ids of several batches at a time, so that each shard gets few long rows."""
    keys, ids = [], []
    for batch in batches:
        keys.append(batch.column(0).to_numpy().view("u8"))
        ids.append(batch.column(1).to_numpy())
        if sum(map(len, keys)) >= DEALT_KEYS:
            yield np.concatenate(keys), np.concatenate(ids)
            keys, ids = [], []
    if keys:
        yield np.concatenate(keys), np.concatenate(ids)


def repeated_members(docs: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                     name: str) -> DataFrame:
    """``name`` and ``doc_id`` of every document that shares a key with another one.

    The batches of ``keys_of`` hold keys and document ids, each pair once.  Both travel
    together as packed arrays, so finding who shares a key takes one shuffle.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _gathered(keys_of(batches)):
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            bounds = np.searchsorted(keys, np.arange(SHARDS, dtype="u8") << np.uint64(54)).tolist() + [len(keys)]
            rows = [(n, keys[a:b].tobytes(), *_narrow(ids[a:b])) for n, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            if rows:
                types = (pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["shard", "keys", "low", "span", "ids"])

    def members(keys: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        same = keys[1:] == keys[:-1]
        found = np.zeros(len(keys), bool)
        found[1:] |= same
        found[:-1] |= same
        return pa.RecordBatch.from_arrays([pa.array(keys[found].view("i8")), pa.array(ids[found])], names=[name, "doc_id"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One shard after the other, so that a task holds no more than one."""
        shard, keys, ids = None, [], []
        for batch in batches:
            for n, own, *packed in zip(*(batch.column(c).to_pylist() for c in ("shard", "keys", "low", "span", "ids"))):
                if n != shard and keys:
                    yield members(keys, ids)
                    keys, ids = [], []
                shard = n
                keys.append(np.frombuffer(own, "u8"))
                ids.append(_widened(*packed, len(own) // 8))
        if keys:
            yield members(keys, ids)

    return docs.mapInArrow(dealt, "shard int, keys binary, low long, span long, ids binary") \
        .repartition("shard").sortWithinPartitions("shard").mapInArrow(shared, f"{name} long, doc_id long")
