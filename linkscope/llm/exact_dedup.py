"""Exact deduplication of documents as they stream in.

The stream keeps a state row per text that never expires: the digest of the text, the
identifier of the copy that stays, where that copy is stored, and the number of copies.
The state lies in RocksDB on the executors' disks and is backed up to the checkpoint
folder.  Copies are merged within each task before they reach the state, so a text that
a third of all documents share is no hot key.  Digests that occurred more than once are
then checked on the full bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.inputs import id_and_text, lower_ascii
from linkscope.session import work_dir
from linkscope.streaming.common import latest_rows, parquet_stream, run, table_glob, upsert_sink

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every state partition reserves megabytes of disk before it holds a row.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SEEN = "digest string, copies long, keep_id long, keep_file string, keep_row long"


def text_digest(text: Column, digits: int = 64) -> Column:
    """SHA-256 of the text with A-Z in lower case, in hexadecimal, cut to ``digits``."""
    return F.substring(F.sha2(F.encode(lower_ascii(text), "utf-8"), 256), 1, digits)


def remember_texts(spark: SparkSession, source: str, folder: str, digits: int = 64,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` through the state kept below ``folder``.

    A second call takes in only files that are new since the last one.  Returns the state:
    per digest the largest document id, where that document lies, and the copies so far.
    """
    stream = parquet_stream(spark, source, "doc_id long, text string", files_per_batch)
    rows = stream.select(
        text_digest(F.coalesce("text", F.lit("")), digits).alias("digest"),
        F.struct("doc_id", F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("at"))
    seen = (rows.groupBy("digest").agg(F.count("*").alias("copies"), F.max("at").alias("at"))
            .select("digest", "copies", F.col("at.doc_id").alias("keep_id"),
                    F.col("at.file").alias("keep_file"), F.col("at.row").alias("keep_row")))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        run(seen.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{folder}/seen")),
            f"{folder}/checkpoint")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return latest_rows(spark, f"{folder}/seen", SEEN, ["digest"])


def mark_copies(docs: DataFrame, seen: DataFrame, digits: int = 64) -> DataFrame:
    """One row per document: which copy stays, how many there are, and whether this one stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    Documents whose digest occurred more than once are compared on their full text; should
    different texts share a digest, they are grouped by the text itself.  A repeated row
    counts as another copy of its document.
    """
    own = id_and_text(docs).select("doc_id", lower_ascii(F.col("text")).alias("text")) \
        .withColumn("text_sha256", F.sha2(F.encode("text", "utf-8"), 256)) \
        .withColumn("digest", F.substring("text_sha256", 1, digits))
    hits = seen.where("copies > 1").select("digest")
    clashes = (own.join(hits, "digest", "left_semi").groupBy("digest")
               .agg(F.min("text").alias("least"), F.max("text").alias("most"))
               .where("least != most").select("digest"))
    groups = own.drop("text").join(seen.select("digest", "keep_id", "copies"), "digest")
    if not clashes.isEmpty():
        unclear = own.join(clashes, "digest", "left_semi")
        by_text = unclear.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
        groups = groups.join(clashes, "digest", "left_anti").unionByName(
            unclear.join(by_text, "text").select(groups.columns))
    return groups.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                         (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the whole documents table through the deduplication and report every document."""
    source = table_glob(tables_dir, "documents")
    seen = remember_texts(spark, source, work_dir(spark, "exact-dedup"), files_per_batch=files_per_batch)
    return mark_copies(spark.read.schema("doc_id long, text string").parquet(source), seen)
