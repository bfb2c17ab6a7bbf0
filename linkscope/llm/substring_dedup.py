"""Removing passages that an earlier document already has.

A window is a number of words in a row.  Each window is assigned to the smallest hash of
five words in it, its anchor; equal windows have equal anchors.  Only windows whose anchor
occurs in several documents can repeat, and they are dealt out by anchor into shards.  Each
shard indexes its passages (see :mod:`linkscope.llm.fm_index`), streams their windows
through a backward search and reports those that an earlier document has as well.  Windows
of a very common anchor are spread over many shards by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.fm_index import FMIndex
from linkscope.llm.inputs import documents, id_and_text, slices, stored
from linkscope.llm.repeated_keys import repeated_keys
from linkscope.llm.words import Words

WINDOW = 13
ANCHOR = 5
SLICE = 1 << 20
SPREAD = 2000
SHARD_WORDS = 250_000


def anchor_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, windows) of all neighbouring windows that share an anchor."""
    gram = min(ANCHOR, window)
    reach = window - gram + 1
    n = len(words.hashes) - window + 1
    if n <= 0:
        return np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8")
    grams = np.full(len(words.hashes), np.iinfo("u8").max, "u8")
    hashes, first = words.sequences(gram)
    grams[first] = hashes
    lows, done = grams, 1
    while done < reach:
        step = min(done, reach - done)
        lows = np.minimum(lows[:-step], lows[step:])
        done += step
    text = words.text_of_word()
    inside = text[:n] == text[window - 1:]
    head = inside.copy()
    head[1:] &= ~inside[:-1] | (lows[1:n] != lows[:n - 1]) | (text[1:n] != text[:n - 1])
    first = np.flatnonzero(head)
    done = np.concatenate([[0], np.cumsum(inside)])
    return lows[first], first, done[np.append(first[1:], n)] - done[first]


def _anchors(window: int):
    """The different anchors of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            words = Words.of(batch.column("text"))
            anchor, first, _ = anchor_runs(words, window)
            text = words.text_of_word()[first]
            order = np.lexsort((anchor, text))
            anchor, text = anchor[order], text[order]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[new].view("i8")), batch.column("doc_id").take(pa.array(text[new]))],
                names=["anchor", "doc_id"])
    return rows


def _passages(window: int):
    """The words of a document's shared runs, as 32-bit hashes, with the shard they go to."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sharing = (batch.filter(batch.column("shared").is_valid()) for batch in batches)
        for batch in slices(sharing, limit=SLICE):
            words = Words.of(batch.column("text"))
            short = (words.hashes >> np.uint64(32)).astype("u4")
            whole, place = words.sequences(window)
            hashes = np.zeros(len(short), "u8")
            hashes[place] = whole
            anchor, first, count = anchor_runs(words, window)
            text = words.text_of_word()[first]
            shared = batch.column("shared")
            known = shared.flatten()
            holders = known.field("holders").to_numpy()
            known = known.field("anchor").to_numpy().view("u8") + _text_key(
                np.repeat(np.arange(len(batch)), pc.list_value_length(shared).to_numpy()))
            order = np.argsort(known)
            key = anchor + _text_key(text)
            at = np.searchsorted(known, key, sorter=order).clip(max=len(known) - 1)
            own = known[order[at]] == key
            spread = holders[order[at]] // SPREAD
            first, count, anchor, text, spread = (x[own] for x in (first, count, anchor, text, spread))
            each = np.where(spread > 0, count, 1)
            run = np.repeat(np.arange(len(first)), each)
            step = np.arange(len(run)) - np.repeat(np.cumsum(each) - each, each)
            start = first[run] + step
            size = np.where(spread > 0, 1, count)[run] + window - 1
            part = hashes[start] % (spread[run] + 1).astype("u8")
            shard = anchor[run] + part * np.uint64(0x9E3779B97F4A7C15)
            passages = [short[a:b].tobytes() for a, b in zip(start.tolist(), (start + size).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.view("i8")), batch.column("doc_id").take(pa.array(text[run])),
                 pa.array((start - words.firsts[text[run]]).astype("i4")), pa.array(passages, pa.binary())],
                names=["shard", "doc_id", "first", "words"])
    return rows


def _text_key(text: np.ndarray) -> np.ndarray:
    return text.astype("u8") * np.uint64(0xD1342543DE82EF95)


def _search(window: int):
    """Search a shard's passages in the index of the same shard."""
    def found(shard: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(shard)
        doc_id, first = table["doc_id"].to_numpy(), table["first"].to_numpy()
        number: dict[bytes, int] = {}
        passage = np.array([number.setdefault(x, len(number)) for x in table["words"].to_pylist()])
        owner = np.full(len(number), np.iinfo("i8").max)
        np.minimum.at(owner, passage, doc_id)
        sizes = np.array([len(x) // 4 for x in number])
        words = np.frombuffer(b"".join(number), "u4")
        text = np.zeros(len(words) + len(sizes), "i8")
        text[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = \
            np.unique(words, return_inverse=True)[1] + 1
        index = FMIndex(text, window)
        windows = sizes - window + 1
        starts = np.cumsum(windows) - windows
        offset = np.arange(windows.sum()) - np.repeat(starts, windows)
        length, low, high = index.match(
            text, np.repeat(np.cumsum(sizes + 1) - sizes - 1, windows) + offset + window - 1, window)
        holder = np.append(np.repeat(owner, sizes + 1)[index.order], np.iinfo("i8").max)
        spans, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(spans), "i8")
        ends[which] = high
        earliest = np.minimum.reduceat(holder, np.stack([spans, ends], 1).ravel())[::2][which]
        earliest[length < window] = np.iinfo("i8").max
        each = windows[passage]
        row = np.repeat(np.arange(len(passage)), each)
        step = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
        repeat = earliest[starts[passage[row]] + step] < doc_id[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id[row][repeat]), pa.array((first[row] + step)[repeat].astype("i4"))],
            names=["doc_id", "first"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards arrive one after another; small ones are indexed together."""
        waiting, size, last = [], 0, None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            if size > SHARD_WORDS and shards[-1] != last:
                cut = int(np.argmax(shards != last))
                yield found([*waiting, batch.slice(0, cut)])
                waiting, size, batch = [], 0, batch.slice(cut)
            waiting.append(batch)
            size += batch.column("words").nbytes // 4
            last = shards[-1]
        if waiting:
            yield found(waiting)
    return rows


def _kept(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            words = Words.of(batch.column("text"))
            counts = words.counts()
            repeats = batch.column("repeats")
            places = repeats.flatten().to_numpy()
            sizes = np.diff(repeats.offsets.to_numpy()) if len(places) else np.zeros(len(counts), "i8")
            at = np.repeat(words.firsts[:-1], sizes) + places
            depth = np.zeros(len(words.hashes) + 1, "i8")
            np.add.at(depth, at, 1)
            np.add.at(depth, at + window, -1)
            gone = np.cumsum(depth[:-1]) > 0
            texts, removed = [], []
            for text, start, end in zip(batch.column("text"), words.firsts, words.firsts[1:]):
                own = gone[start:end]
                texts.append(_without(text.as_buffer(), words, start, end, own) if own.any() else text.as_py())
                removed.append(int(own.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts),
                 pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])
    return rows


def _without(text: pa.Buffer, words: Words, start: int, end: int, gone: np.ndarray) -> str:
    """The text less its repeated words, each with the white space after it."""
    text = text.to_pybytes()
    shift = words.starts[start] - (len(text) - len(text.lstrip(b" \t\n\r\v\f")))
    heads = np.append(words.starts[start:end] - shift, len(text))
    turns = np.flatnonzero(np.diff(gone, prepend=True, append=True))
    return b"".join(text[heads[a]:heads[b]] for a, b in zip(turns[::2], turns[1::2])).decode()


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: the ``text`` that stays, ``n_words`` and ``n_removed``.

    A word goes when it lies in a window whose words also stand, in that order, in a document
    with a smaller id; windows are judged on the given texts.  White space after the words
    that stay is kept.  Null, empty and short texts stay as they are (null as empty).
    Repeated rows of one id are one document to this rule and do not remove each other.
    """
    docs = id_and_text(docs, id_col, text_col)
    anchors = docs.mapInArrow(_anchors(window), "anchor long, doc_id long")
    common = stored(repeated_keys(docs, _anchors(window), "anchor"), "anchors")
    shared = anchors.join(common, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.struct("anchor", "holders")).alias("shared"))
    # Both joins with the texts are left joins, so that one shuffle of the texts serves both.
    passages = docs.join(shared, "doc_id", "left").mapInArrow(
        _passages(window), "shard long, doc_id long, first int, words binary")
    repeats = passages.repartition("shard").sortWithinPartitions("shard") \
        .mapInArrow(_search(window), "doc_id long, first int")
    repeats = repeats.groupBy("doc_id").agg(F.collect_set("first").alias("repeats"))
    return docs.join(repeats, "doc_id", "left") \
        .select("doc_id", "text", F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats")) \
        .mapInArrow(_kept(window), "doc_id long, text string, n_words long, n_removed long")


def kept_text_digests(spark: SparkSession, tables_dir: str, window: int = WINDOW) -> DataFrame:
    """Remove repeated passages of 13 words or more from the whole documents table."""
    kept = remove_repeats(documents(spark, tables_dir), window)
    words = F.array_join(F.array_remove(F.split("text", "[ \\t-\\r]+"), ""), " ")
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.encode(words, "utf-8"), 256).alias("kept_sha256"))
