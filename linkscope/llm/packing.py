"""Best-fit packing: documents into as few training sequences of fixed length as possible.

Only documents longer than a sequence are cut.  The pieces are placed by bulk-synchronous
best fit: pieces and gaps are both ordered by size, every run of equal pieces is matched
with the smallest gap that holds it (its successor), pieces and gaps of a match are paired
by rank, the gaps shrink, and the next match follows until all runs are placed.

Lengths are whole numbers up to the sequence length, so the runs of equal length are at
most that many, whatever the size of the corpus.  The matching works on runs; the pieces
themselves are counted, ranked and placed by Spark.  A length that most documents share is
ranked part by part, so no task gathers it.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.inputs import documents, id_and_text, slices, stored, tokenizer_file
from linkscope.llm.token_ids import encoder, read_definition

SEQUENCE_LENGTH = 2048
SLICE = 1 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, " \
         "sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and place all of them.

    Returns a row per piece: document, piece number, where it starts in the document's
    ids, its length, a checksum of its ids, its sequence and its offset there.  Sequences
    have no gaps between pieces.  A null or empty text is the end id alone; repeated
    rows are packed once each; an empty table gives no rows.
    """
    return place(cut(id_and_text(docs, id_col, text_col), tokenizer, capacity, end_id), capacity)


def cut(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids, ranked within (part of the table, length)."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(definition, drops_space=True)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, limit=SLICE):
            rows = []
            texts = batch.column("text").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of.encode(texts)):
                ids = memoryview(ids + end)
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    length = len(piece) // 4
                    rows.append((doc_id, n, at // 4, length, zlib.crc32(piece), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)], names=_PIECE_NAMES)

    return stored(docs.mapInArrow(pieces, PIECES), "pieces")


_PIECE_NAMES = [c.split()[0] for c in PIECES.split(", ")]
_PIECE_TYPES = [pa.int32() if c.endswith(" int") else pa.int64() for c in PIECES.split(", ")]


def place(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every ranked piece its sequence and offset."""
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    runs = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    matches = match_runs(runs, capacity)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = matches
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            rank = rank + batch.column("first").to_numpy()
            low = np.searchsorted(lengths, length)
            high = np.searchsorted(lengths, length, "right")
            while (open_ := high - low > 1).any():
                middle = (low + high) // 2
                right = open_ & (ranks[middle.clip(max=len(ranks) - 1)] <= rank)
                low, high = np.where(right, middle, low), np.where(open_ & ~right, middle, high)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequences[low] + rank - ranks[low]), pa.array(offsets[low])],
                names=[c.split()[0] for c in PLACED.split(", ")])

    return pieces.join(firsts, ["part", "length"]).mapInArrow(placed, PLACED)


def match_runs(runs: dict[int, int], capacity: int) -> tuple[np.ndarray, ...]:
    """Best fit over runs of equal pieces, longest first.

    ``runs`` maps a length to its number of pieces.  Returns four arrays, a match each:
    piece length, first rank, first sequence and offset; the pieces of a match go to
    consecutive sequences.  There are never more matches than a small multiple of
    ``capacity`` squared over the shortest length, independent of the number of pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs of sequences
    sizes: list[int] = []  # gaps in use, ascending
    matches, sequences = [], 0

    def add(gap: int, first: int, n: int) -> None:
        if gap and not gaps[gap]:
            bisect.insort(sizes, gap)
        if gap:
            gaps[gap].append((first, n))

    for length in sorted(runs, reverse=True):
        rank, left = 0, runs[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first = capacity, sequences
                n = -(-left // (capacity // length))
                sequences += n
            taken = min(left, n)
            matches.append((length, rank, first, capacity - gap))
            rank, left = rank + taken, left - taken
            add(gap - length, first, taken)
            if n > taken:
                add(gap, first + taken, n - taken)
    columns = np.array(sorted(matches), "i8").reshape(-1, 4).T
    return tuple(np.ascontiguousarray(c) for c in columns)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                     capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack the whole documents table into sequences of 2,048 ids."""
    return pack_documents(documents(spark, tables_dir),
                          tokenizer or tokenizer_file("word_bpe_49k.json"), capacity)
