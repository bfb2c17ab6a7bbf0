"""Stream sources, triggers and idempotent micro-batch sinks."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def table_glob(tables_dir: str, name: str) -> str:
    """A stream source path for one table of a folder (a Parquet file or folder).

    The file stream source expects a folder or a glob; a one-alternative brace glob
    names exactly the table.
    """
    return os.path.join(tables_dir, "{" + f"{name}.parquet" + "}")


def parquet_stream(spark: SparkSession, source: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder or glob as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True, path: str | None = None,
        state_partitions: int | None = None):
    """Start a streaming query with its checkpoint.

    ``once=True`` processes everything available now and stops (a scheduled run);
    otherwise the query keeps running and is returned.  A stateful query keeps the
    number of state partitions it first started with for the life of its checkpoint,
    so it is chosen here (default: one per core of the cluster) instead of being
    inherited from the session's shuffle setting; the session itself is unchanged,
    as a stream runs on its own copy of the session taken at start.
    """
    spark = SparkSession.active()
    partitions = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        query = writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(key, previous)
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch into ``<base>/batch=<id>``, replacing it on replay."""
    df.write.mode("overwrite").parquet(f"{base.rstrip('/')}/batch={batch_id}")


def upsert_sink(base: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function storing each batch's updated aggregate rows."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, base, batch_id)
    return sink


def latest_rows(spark: SparkSession, base: str, schema: str, keys: list[str]) -> DataFrame:
    """The final state of an update-mode aggregate kept by ``upsert_sink``: for each key,
    the row of the latest batch that emitted it."""
    rows = spark.read.schema(schema + ", batch BIGINT").parquet(base)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (rows.withColumn("_rn", F.row_number().over(newest))
            .where(F.col("_rn") == 1).drop("_rn", "batch"))


def batch_rows(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` under ``base`` (without the batch column)."""
    return spark.read.schema(schema + ", batch BIGINT").parquet(base).drop("batch")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
