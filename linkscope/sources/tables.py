"""Typed access to the folder of input tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscope import schemas
from linkscope.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def host_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "host_links")


def hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hosts")


def link_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_feed")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")
