"""The stored inverted index: one folder per artefact, partitioned by shard.

    <index>/postings/shard=N/   shard, term, doc_id, tf    (files range-sorted by term)
    <index>/urls/shard=N/       shard, doc_id, url
    <index>/markers/shard=N/    finished, postings, documents, occurrences, digest, source

A shard is written as: marker "not finished" -> postings -> urls -> marker "finished"
with its counts.  Each step replaces only the partitions of the shards being written
(dynamic partition overwrite), so other shards are never touched, and a run stopped at
any point leaves the shard unfinished, to be rebuilt by the next refresh.

Postings are range-partitioned on (shard, term) before writing, so a large shard is
split over many tasks and files, and each file covers a narrow term range: an exact
term probe skips most row groups through Parquet min/max statistics.

The markers are the catalogue of the index.  ``digest`` stands for the text a shard was
built from, ``source`` for the files that text was last seen in, so later sessions can
tell what changed (see ``index_sync``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope import schemas
from linkscope.operators.corpus import BLOCK_LINES, select_shards
from linkscope.operators.index import index_rows, postings_of, urls_of


def _paths(index_dir: str) -> dict[str, str]:
    base = index_dir.rstrip("/")
    return {"postings": f"{base}/postings", "urls": f"{base}/urls",
            "markers": f"{base}/markers"}


def _overwrite_shards(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard").parquet(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a completely written table is stored at ``path``."""
    fs, jpath = _hadoop_fs(spark, f"{path}/_SUCCESS")
    return fs.exists(jpath)


def partition_shards(spark: SparkSession, path: str) -> set[int]:
    """Shards that have a ``shard=N`` folder under ``path`` (a metadata listing)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return set()
    found = set()
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("shard="):
            try:
                found.add(int(name[len("shard="):]))
            except ValueError:
                continue
    return found


def _markers(spark: SparkSession, index_dir: str) -> DataFrame | None:
    path = _paths(index_dir)["markers"]
    if not partition_shards(spark, path):
        return None
    return spark.read.schema(schemas.INDEX_MARKERS).parquet(path)


def finished_shards(spark: SparkSession, index_dir: str) -> set[int]:
    """Shards whose postings and urls were both completely written by an earlier run."""
    markers = _markers(spark, index_dir)
    if markers is None:
        return set()
    p = _paths(index_dir)
    have_postings = partition_shards(spark, p["postings"])
    have_urls = partition_shards(spark, p["urls"])
    done = set()
    for row in markers.where(F.col("finished")).select("shard", "postings", "documents").collect():
        postings_ok = row["postings"] == 0 or row["shard"] in have_postings
        urls_ok = row["documents"] == 0 or row["shard"] in have_urls
        if postings_ok and urls_ok:
            done.add(row["shard"])
    return done


def catalogue(spark: SparkSession, index_dir: str) -> DataFrame:
    """One marker per finished shard of the index, shards without postings included."""
    markers = _markers(spark, index_dir)
    if markers is None:
        return spark.createDataFrame([], schemas.INDEX_MARKERS)
    return markers.where("finished").select(*schemas.INDEX_MARKERS.names)


def mark_shards(spark: SparkSession, index_dir: str, rows: list[tuple]) -> None:
    """Replace the markers of some shards; ``rows`` have the columns of INDEX_MARKERS."""
    if rows:
        _overwrite_shards(spark.createDataFrame(rows, schemas.INDEX_MARKERS).repartition(1),
                          _paths(index_dir)["markers"])


def shards_with_lines(lines: DataFrame, shards: Iterable[int | None] | None) -> list[int]:
    """Distinct shards of ``lines`` among ``shards`` (all when None), ascending."""
    present = select_shards(lines, shards).select("shard").distinct().collect()
    return sorted(r["shard"] for r in present)


def shard_digests(lines: DataFrame, shards: Iterable[int | None] | None = None) -> dict[int, str]:
    """A digest of the numbered lines of every shard that has any (of the listed ones)."""
    line = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    found = select_shards(lines, shards).groupBy("shard").agg(
        F.concat_ws("-", F.count(F.lit(1)), F.sum(line)).alias("digest"))
    return {r["shard"]: r["digest"] for r in found.collect()}


def save_index(lines: DataFrame, index_dir: str, shards: Iterable[int | None] | None = None,
               block_lines: int = BLOCK_LINES, partitions: int | None = None,
               digests: dict[int, str] | None = None, sources: dict[int, str] | None = None) -> DataFrame:
    """Build and store the index of the listed shards (all when None).

    Returns one row per written shard: shard, postings, documents, occurrences.
    Shards without lines are not written.  ``digests`` are those of the listed shards
    where the caller has them already, ``sources`` names the files they came from.
    """
    spark = lines.sparkSession
    p = _paths(index_dir)
    if digests is None:
        digests = shard_digests(lines, shards)
    sources = sources or {}
    written = sorted(digests)
    if not written:
        return spark.createDataFrame([], "shard INT, postings BIGINT, documents BIGINT, "
                                         "occurrences BIGINT")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = select_shards(lines, written)

    # Shards that already carry a marker are marked unfinished before their data is
    # replaced; shards without a marker are unfinished anyway.
    marked = sorted(set(written) & partition_shards(spark, p["markers"]))
    if marked:
        pending = spark.createDataFrame([(s, False, None, None, None, None, None) for s in marked],
                                        schemas.INDEX_MARKERS)
        _overwrite_shards(pending.repartition(1), p["markers"])

    # Postings and urls come from one framing pass over the chosen shards, kept for
    # the two writes (and the samples their range partitioning takes) and the counts
    # recorded in the finished markers, which are written only after both parts.
    attributed = index_rows(chosen, block_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        postings = postings_of(attributed)
        _overwrite_shards(postings.repartitionByRange(n, "shard", "term")
                          .sortWithinPartitions("shard", "term", "doc_id"), p["postings"])
        urls = urls_of(attributed)
        _overwrite_shards(urls.repartitionByRange(n, "shard", "doc_id")
                          .sortWithinPartitions("shard", "doc_id"), p["urls"])
        per_shard_postings = postings.groupBy("shard").agg(
            F.count(F.lit(1)).alias("postings"), F.sum("tf").alias("occurrences"))
        per_shard_urls = urls.groupBy("shard").agg(F.count(F.lit(1)).alias("documents"))
        shard_rows = spark.createDataFrame([(s, digests[s], sources.get(s)) for s in written],
                                           "shard INT, digest STRING, source STRING")
        counts = (shard_rows.join(per_shard_postings, "shard", "left")
                  .join(per_shard_urls, "shard", "left")
                  .select("shard", F.lit(True).alias("finished"),
                          F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                          F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
                          F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                          "digest", "source"))
        _overwrite_shards(counts.repartition(1), p["markers"])
    finally:
        attributed.unpersist()
    return (spark.read.schema(schemas.INDEX_MARKERS).parquet(p["markers"])
            .where(F.col("shard").isin(written))
            .select("shard", "postings", "documents", "occurrences"))


def _without_emptied(rows: DataFrame, index_dir: str, count: str) -> DataFrame:
    """Leave out removed shards and those whose latest index has none of these rows.

    Writing replaces only the folders of shards that have rows, so a shard that lost all of
    them still has its old folder; its marker tells.
    """
    markers = _markers(rows.sparkSession, index_dir)
    if markers is None:
        return rows
    return rows.join(markers.where(F.col(count) == 0).select("shard"), "shard", "left_anti")


def load_postings(spark: SparkSession, index_dir: str,
                  shards: Iterable[int | None] | None = None) -> DataFrame:
    """Stored postings of the listed shards (all when None); only those folders are read."""
    path = _paths(index_dir)["postings"]
    if not partition_shards(spark, path):
        return spark.createDataFrame([], schemas.POSTINGS)
    df = _without_emptied(spark.read.schema(schemas.POSTINGS).parquet(path), index_dir, "postings")
    return select_shards(df, shards).select("shard", "term", "doc_id", "tf")


def load_urls(spark: SparkSession, index_dir: str,
              shards: Iterable[int | None] | None = None) -> DataFrame:
    """Stored url lists of the listed shards (all when None)."""
    path = _paths(index_dir)["urls"]
    if not partition_shards(spark, path):
        return spark.createDataFrame([], schemas.URLS)
    df = _without_emptied(spark.read.schema(schemas.URLS).parquet(path), index_dir, "documents")
    return select_shards(df, shards).select("shard", "doc_id", "url")


def refresh_index(lines: DataFrame, index_dir: str, shards: Iterable[int | None],
                  block_lines: int = BLOCK_LINES) -> DataFrame:
    """Build only the requested shards that lack a finished index.

    Returns one row per distinct requested shard: shard, built.  Finished and
    unrequested shards are left as they are; repeating the call builds nothing.
    """
    spark = lines.sparkSession
    requested = sorted({int(s) for s in shards if s is not None})
    done = finished_shards(spark, index_dir)
    todo = [s for s in requested if s not in done]
    built = set(shards_with_lines(lines, todo)) if todo else set()
    if built:
        save_index(lines, index_dir, sorted(built), block_lines)
    return spark.createDataFrame([(s, s in built) for s in requested], "shard INT, built BOOLEAN")
