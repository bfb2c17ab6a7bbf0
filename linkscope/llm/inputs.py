"""Reading the corpus tables and walking their texts in bounded slices."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.session import table_path, work_dir

SLICE_BYTES = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: Sequence[str] = ()) -> DataFrame:
    """The two columns an operator needs, under fixed names, and those to ``keep``.

    A null text counts as empty.
    """
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"), *(docs[c] for c in keep))


def _new_table(spark: SparkSession, name: str) -> str:
    path = work_dir(spark, name)
    if _written.get() is not None:
        _written.get().append(path)
    return path


@contextmanager
def tables_written() -> Iterator[list[str]]:
    """Paths of the tables that ``stored`` and ``stored_rows`` write within the block."""
    paths: list[str] = []
    before = _written.set(paths)
    try:
        yield paths
    finally:
        _written.reset(before)


def delete_tables(spark: SparkSession, tables: list[str]) -> None:
    """Delete tables that ``tables_written`` listed, and let Spark drop shuffles no longer used.

    Spark deletes shuffle files once the driver has collected the data frames behind them.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(table)
        path.getFileSystem(conf).delete(path, True)
    jvm.System.gc()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This computes it once for several uses, cuts its lineage, and keeps it when an
    executor is lost.
    """
    path = _new_table(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_rows(docs: DataFrame, name: str) -> DataFrame:
    """Store ``docs`` with a number for each row, ``row``, in buckets of that number.

    Joins on ``row`` then leave the texts where they are, so they are shuffled only once
    however many joins follow.  The catalog entry that Spark needs to write buckets is
    dropped at once; the files stay below the checkpoint folder.
    """
    spark = docs.sparkSession
    table, buckets = f"rows_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.withColumn("row", F.monotonically_increasing_id()).repartition(buckets, "row") \
        .write.bucketBy(buckets, "row").option("path", _new_table(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``.

    A single longer text stays whole, so working memory follows the slice or the
    longest text, never the number of rows in a batch.
    """
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(
            zero_copy_only=False)
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def small_batches(spark: SparkSession, limit: int = SLICE_BYTES) -> None:
    """Let Spark pass rows to Python in batches of about ``limit`` bytes, unless the session says otherwise.

    By default a batch holds 10,000 rows, however long their texts are, and both the executor
    and its Python worker keep several copies of it.  The setting stays with the session, as
    Spark reads it only when a result is computed.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, limit)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
