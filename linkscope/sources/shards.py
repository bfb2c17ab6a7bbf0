"""Corpus shard files: ``data-NNNNN-of-MMMMM`` text files, plain or gzip-compressed.

Lines are numbered in file order.  Text sources carry no row index, so the order is
recovered from the split a row was read from (its byte offset in the file) and the
row's position inside that split: each split is counted, a small per-split table turns
the counts into starting line numbers, and rows are numbered within their split.  No
task ever holds more than one split, whatever the shard size.  Gzip files are not
splittable and form one split each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope import schemas
from linkscope.operators.corpus import read_corpus

SHARD_FILE_PATTERN = r"data-(\d+)-of-\d+"


def read_shard_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of shard files: shard (from the file name), line_no (from 0), line.

    Only ``\\n`` ends a line; a ``\\r`` before it stays part of the line.
    """
    raw = (spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
           .select(F.col("value").alias("line"),
                   F.regexp_extract(F.col("_metadata.file_name"), SHARD_FILE_PATTERN, 1)
                   .cast("int").alias("shard"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_seq")))
    per_split = raw.groupBy("shard", "_file", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("shard", "_file").orderBy("_split")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_split.select("shard", "_file", "_split",
                               F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    in_split = Window.partitionBy("shard", "_file", "_split").orderBy("_seq")
    numbered = raw.withColumn("_k", F.row_number().over(in_split) - 1)
    return (numbered.join(offsets, ["shard", "_file", "_split"], "inner")
            .select("shard", (F.col("_base") + F.col("_k")).alias("line_no"), "line"))


def ingest_shards(spark: SparkSession, paths: str | Sequence[str], dest: str) -> DataFrame:
    """Frame shard files into records and store them at ``dest`` partitioned by shard.

    Only the shards present in ``paths`` are replaced; returns the stored table.
    """
    corpus = read_corpus(read_shard_lines(spark, paths))
    (corpus.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard").parquet(dest))
    return spark.read.schema(schemas.CORPUS).parquet(dest).select("shard", "doc_id", "url", "entries")
