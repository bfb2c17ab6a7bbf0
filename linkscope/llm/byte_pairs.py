"""Byte-pair encoding and decoding of whole texts.

Running text is encoded stretch by stretch.  Long text without a safe place to cut is
halved, the halves are encoded side by side, and windows around the joins are encoded again
until both sides agree (see :mod:`linkscope.llm.token_ids`).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.inputs import documents, id_and_text, slices, tokenizer_file
from linkscope.llm.token_ids import WRITTEN_BYTES, encoder, read_definition


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, as little-endian 32-bit integers.

    Equal to the tokenizers library without special, truncated or padded ids.  A null or
    empty text gives no ids; repeated rows are encoded once each.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(definition, drops_space=False)
        for batch in slices(batches):
            found = of.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(ids, "doc_id long, ids binary")


def byte_table(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, special tokens included."""
    byte_of, rules = {c: b for b, c in WRITTEN_BYTES.items()}, json.loads(definition)
    special = {t["id"]: t["content"].encode() for t in rules["added_tokens"]}
    plain = {i: bytes(byte_of[c] for c in piece)
             for piece, i in rules["model"]["vocab"].items() if i not in special}
    table = plain | special
    return [table.get(i, b"") for i in range(max(table) + 1)]


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the decoded ``text`` to rows of ``doc_id`` and ``ids``; bytes that are no UTF-8 become U+FFFD."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(definition.value).__getitem__
        for batch in slices(batches, "ids"):
            found = [b"".join(map(table, np.frombuffer(x, "<u4").tolist())).decode(errors="replace")
                     for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(found, pa.string())],
                names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, ids binary, text string")


def round_trip_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode the whole documents table; digest the ids and the decoded texts."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    decoded = decode(encode(documents(spark, tables_dir), path), path)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
