"""Streaming jobs over the crawler link feed.

Feed lines are classified as in the batch reader (kept, skipped, invalid).  A delivery
is a distinct (seen_at, line) pair; the deduplicating stream forgets a delivery once the
72-hour watermark on seen_at has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope import schemas
from linkscope.plans import feed as feed_sql
from linkscope.session import work_dir
from linkscope.sources.text import INVALID, KEPT, parse_edges
from linkscope.streaming.common import (
    batch_rows,
    empty,
    latest_rows,
    parquet_stream,
    path_exists,
    run,
    table_glob,
    upsert_sink,
    write_batch,
)

FEED_DELAY = "72 hours"
WINDOW = "1 hour"
DELIVERY_COLUMNS = "seen_at TIMESTAMP, line STRING, src BIGINT, dst BIGINT"


def validate_feed_stream(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                         max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Append kept links to ``<out_dir>/links`` and invalid lines to
    ``<out_dir>/quarantine``, both keyed by batch id so a replay writes nothing twice."""
    stream = parse_edges(parquet_stream(spark, source, schemas.LINK_FEED, max_files_per_trigger))
    links, quarantine = f"{out_dir}/links", f"{out_dir}/quarantine"

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(F.col("status") == KEPT).select("seen_at", "src", "dst"),
                        links, batch_id)
            write_batch(batch.where(F.col("status") == INVALID).select("seen_at", "line"),
                        quarantine, batch_id)
        finally:
            batch.unpersist()

    run(stream.writeStream.outputMode("append").foreachBatch(split),
        f"{out_dir}/checkpoints/validation", once)
    return links, quarantine


def streaming_feed_validation(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Kept feed links as they stream in (seen_at, src, dst), repeats kept; invalid
    lines go to the quarantine table."""
    out_dir = (out_dir or work_dir(spark, "streaming_feed_validation")).rstrip("/")
    links, _ = validate_feed_stream(spark, table_glob(tables_dir, "link_feed"), out_dir)
    schema = "seen_at TIMESTAMP, src BIGINT, dst BIGINT"
    if not path_exists(spark, links):
        return empty(spark, schema)
    return batch_rows(spark, links, schema)


def dedupe_deliveries(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                      max_files_per_trigger: int | None = None) -> str:
    """Stream kept deliveries, each (seen_at, line) once, into ``<out_dir>/deliveries``."""
    stream = parse_edges(parquet_stream(spark, source, schemas.LINK_FEED, max_files_per_trigger))
    kept = (stream.where(F.col("status") == KEPT)
            .select("seen_at", "line", "src", "dst")
            .withWatermark("seen_at", FEED_DELAY)
            .dropDuplicatesWithinWatermark(["seen_at", "line"]))
    path = f"{out_dir}/deliveries"
    run(kept.writeStream.format("parquet").outputMode("append"),
        f"{out_dir}/checkpoints/deliveries", once, path)
    return path


def _deliveries_stream(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(schemas.LINK_FEED.fields + [T.StructField("src", T.LongType()),
                                                      T.StructField("dst", T.LongType())])
    return parquet_stream(spark, path, schema).withWatermark("seen_at", FEED_DELAY)


def streaming_feed_out_degree(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Newly seen links per source host, each delivery counted once: src, links."""
    out_dir = (out_dir or work_dir(spark, "streaming_feed_out_degree")).rstrip("/")
    deliveries = dedupe_deliveries(spark, table_glob(tables_dir, "link_feed"), out_dir)
    schema = "src BIGINT, links BIGINT"
    if not path_exists(spark, deliveries):
        return empty(spark, schema)
    counts = _deliveries_stream(spark, deliveries).groupBy("src") \
        .agg(F.count(F.lit(1)).alias("links"))
    base = f"{out_dir}/out_degree"
    run(counts.writeStream.outputMode("update").foreachBatch(upsert_sink(base)),
        f"{out_dir}/checkpoints/out_degree")
    return latest_rows(spark, base, schema, ["src"])


def streaming_feed_hourly_links(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Kept deliveries per hour of crawl time and their distinct sources:
    window_start, links, sources.  Late lines update their own hour."""
    out_dir = (out_dir or work_dir(spark, "streaming_feed_hourly_links")).rstrip("/")
    deliveries = dedupe_deliveries(spark, table_glob(tables_dir, "link_feed"), out_dir)
    if not path_exists(spark, deliveries):
        return empty(spark, "window_start TIMESTAMP, links BIGINT, sources BIGINT")
    # Distinct sources cannot be counted incrementally, so the stream maintains links per
    # (hour, source); an hour's report then sums its rows and counts them.
    per_source = (_deliveries_stream(spark, deliveries)
                  .groupBy(F.window("seen_at", WINDOW).alias("w"), "src")
                  .agg(F.count(F.lit(1)).alias("links"))
                  .select(F.col("w.start").alias("window_start"), "src", "links"))
    base = f"{out_dir}/hour_source"
    run(per_source.writeStream.outputMode("update").foreachBatch(upsert_sink(base)),
        f"{out_dir}/checkpoints/hour_source")
    current = latest_rows(spark, base, "window_start TIMESTAMP, src BIGINT, links BIGINT",
                          ["window_start", "src"])
    return current.groupBy("window_start").agg(F.sum("links").alias("links"),
                                               F.count(F.lit(1)).alias("sources"))


# ---- reference SQL (DuckDB, over views named after the tables) -------------------

_FEED = f"WITH {feed_sql.FEED_CTES}"

STREAMING_FEED_VALIDATION_SQL = f"""{_FEED}
SELECT seen_at, src, dst FROM f_parsed WHERE status = 'kept'"""

STREAMING_FEED_OUT_DEGREE_SQL = f"""{_FEED}
SELECT src, count(*) AS links FROM f_deliveries GROUP BY src"""

STREAMING_FEED_HOURLY_LINKS_SQL = f"""{_FEED}
SELECT date_trunc('hour', seen_at) AS window_start, count(*) AS links,
       count(DISTINCT src) AS sources
FROM f_deliveries GROUP BY 1"""
