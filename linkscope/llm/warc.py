"""WARC archives compressed with Zstandard: writing them from a table and reading them back.

An archive starts with a skippable frame that holds the compression dictionary; each record
is a frame of its own, so a reader decodes one record at a time.  Archives are written and
read through the file system that their address names (``file://``, ``s3://``, ``hdfs://``).
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.inputs import slices, stored
from linkscope.session import table_path, work_dir

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
READ_BYTES = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, target_uri string, payload_digest string, " \
          "payload_bytes long, refers_to string, payload binary"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as ``payload`` bytes, with ``refers_to``: the first page that has the same payload.

    Of pages with equal payloads of at least ``least_bytes`` the one with the smallest id
    keeps its payload.  Copies are counted part by part before they meet, and only digests
    move.  A null page is an empty payload.
    """
    own = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"),
                       F.encode(F.coalesce(pages["html"], F.lit("")), "utf-8").alias("payload"))
    own = own.withColumn("sha1", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    firsts = own.groupBy("sha1").agg(F.min("page_id").alias("first"))
    return own.join(firsts, "sha1", "left").select(
        "page_id", "url", "payload",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def page_uri(page_id: int) -> str:
    return f"urn:x-page:{page_id}"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a whole HTTP response, or a revisit with the response's headers only."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{page_uri(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{page_uri(refers_to)}>", "WARC-Profile": REVISIT_PROFILE}
        payload = b""
    headers["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def file_system(address: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of an address; one slash after the scheme or a bare path will do."""
    scheme, colon, rest = address.rpartition(":") if "://" not in address else ("", "", "")
    if colon or address.startswith("/"):
        address = f"{scheme or 'file'}://{rest or address}"
    return pafs.FileSystem.from_uri(address)


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from an archive's first records; none where they are too few or too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write one archive per task below ``folder``; returns their addresses and record counts.

    An archive is written under a name of its own attempt and then renamed, so a task that
    is lost or run twice leaves one whole archive.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        path = f"{base}/part-{context.partitionId():06d}.warc.zst"
        attempt = f"{path}.{context.taskAttemptId()}"
        records = (record(*row, date) for batch in slices(batches, "payload")
                   for row in zip(*(batch.column(c).to_pylist()
                                    for c in ("page_id", "url", "payload", "refers_to"))))
        first, size = [], 0
        for one in records:
            first.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        count = 0
        with files.open_output_stream(attempt, compression=None) as out:
            dictionary = train_dictionary(first)
            if dictionary:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            for part in (first, records):
                for one in part:
                    out.write(compressor.compress(one))
                    count += 1
        files.move(attempt, path)
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{path.rsplit('/', 1)[1]}"],
                                          "records": pa.array([count], pa.int64())})

    return stored(pages.select("page_id", "url", "payload", "refers_to")
                  .mapInArrow(write, "archive string, records long"), "archives")


def frames(file: BinaryIO) -> Iterator[bytes]:
    """The decoded frames of an archive, one at a time.

    The dictionary is taken from the leading skippable frame; later skippable frames are
    passed over.  A dictionary may itself be compressed.
    """
    buffer, dictionary, start = b"", None, True

    def filled(n: int) -> bool:
        nonlocal buffer
        while len(buffer) < n and (more := file.read(READ_BYTES)):
            buffer += more
        return len(buffer) >= n

    while filled(1):
        if not filled(4):
            raise ValueError("the archive ends within a frame")
        magic = struct.unpack("<I", buffer[:4])[0]
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if not filled(8) or not filled(8 + (n := struct.unpack("<I", buffer[4:8])[0])):
                raise ValueError("the archive ends within a skippable frame")
            content, buffer = buffer[8:8 + n], buffer[8 + n:]
            if start and magic == DICTIONARY_FRAME:
                if content[:4] == b"\x28\xb5\x2f\xfd":
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            start = False
            continue
        start = False
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts = []
        while not decoder.eof:
            if not filled(1):
                raise ValueError("the archive ends within a record")
            parts.append(decoder.decompress(buffer))
            buffer = decoder.unused_data if decoder.eof else b""
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of one record; raises where they are not valid."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"bad header line: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"missing headers: {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a block of {len(rest) - 4} bytes is stated to have {length}")
    return headers, rest[:length]


def http_payload(block: bytes) -> tuple[int, bytes]:
    """Stated length and content of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length":
            return int(value), payload
    return len(payload), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose addresses stand in column ``archive``.

    A response's payload must have its stated length and digest; the length and digest of a
    revisit are those of the payload it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column("archive").to_pylist():
                files, path = file_system(address)
                with files.open_input_stream(path, compression=None) as file:
                    rows, size = [], 0
                    for data in frames(file):
                        rows.append(_row(data))
                        size += len(data)
                        if size >= SAMPLE_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    tasks = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.select("archive").repartition(tasks).mapInArrow(read, RECORDS)


def _row(data: bytes) -> tuple:
    headers, block = parse_record(data)
    length, payload = http_payload(block)
    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload), sha1_base32(payload)) != (length, digest):
        raise ValueError(f"payload of {headers['warc-record-id']} is damaged")
    refers_to = headers.get("warc-refers-to")
    return (headers["warc-record-id"].strip("<>"), kind, headers.get("warc-target-uri"), digest, length,
            refers_to and refers_to.strip("<>"), payload)


_FIELDS = [(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
           for c in RECORDS.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), _FIELDS)],
                                      names=[n for n, _ in _FIELDS])


def archive_round_trip(spark: SparkSession, tables_dir: str, least_bytes: int = 0) -> DataFrame:
    """Archive the whole pages table, then list what the archives hold, page by page."""
    pages = mark_revisits(spark.read.parquet(table_path(tables_dir, "pages")), least_bytes)
    records = read_archives(write_archives(pages, work_dir(spark, "warc")))
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))
