"""Incremental indexing of corpus lines that arrive as a stream.

Each micro-batch of lines is staged under its batch id (a replay overwrites its own
folder), and only the shards it touched are re-indexed from their staged lines, which
replaces those shards' index partitions.  Shards the batch did not touch are never
rewritten, and a record split over several batches is indexed correctly once its last
line has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope import schemas
from linkscope.plans import index as index_sql
from linkscope.session import work_dir
from linkscope.sources import index_store
from linkscope.streaming.common import parquet_stream, run, table_glob


def index_stream(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                 max_files_per_trigger: int | None = None) -> str:
    """Keep ``<out_dir>/index`` up to date with the corpus lines arriving at ``source``."""
    staging, index_dir = f"{out_dir}/staging", f"{out_dir}/index"
    stream = parquet_stream(spark, source, schemas.CORPUS_LINES, max_files_per_trigger)

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("shard").parquet(f"{staging}/batch={batch_id}")
        touched = index_store.partition_shards(spark, f"{staging}/batch={batch_id}")
        if not touched:
            return
        lines = (spark.read.schema("shard INT, line_no BIGINT, line STRING, batch BIGINT")
                 .parquet(staging)
                 .where(F.col("shard").isin(sorted(touched)) & (F.col("batch") <= batch_id))
                 .select("shard", "line_no", "line")
                 .dropDuplicates(["shard", "line_no"]))
        index_store.save_index(lines, index_dir, sorted(touched))

    run(stream.writeStream.outputMode("append").foreachBatch(index_batch),
        f"{out_dir}/checkpoints/index", once)
    return index_dir


def streaming_index_shards(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Postings of the corpus indexed from a stream of its lines: shard, term, doc_id, tf."""
    out_dir = (out_dir or work_dir(spark, "streaming_index_shards")).rstrip("/")
    index_dir = index_stream(spark, table_glob(tables_dir, "corpus_lines"), out_dir)
    return index_store.load_postings(spark, index_dir)


STREAMING_INDEX_SHARDS_SQL = index_sql.INDEX_CORPUS_SQL
