"""Materialising intermediate results as Parquet tables.

Writing a result once and reading it back cuts the lineage of long plans and lets
several outputs (a text file, a returned DataFrame) share one computation instead of
recomputing it.  If an executor is lost later, only the read is redone.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def files_state(spark: SparkSession, paths: str | Sequence[str]) -> str:
    """A digest of names, sizes and times of the files at or below ``paths``; none of them is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return files.agg(F.concat_ws("-", F.count(F.lit(1)), F.sum(state))).first()[0]


def fitting_folder(spark: SparkSession, run_dir: str, inputs: Sequence[DataFrame], **parameters) -> str:
    """Where a run over these inputs with these parameters keeps its stages.

    That is ``run_dir`` itself, unless an earlier run there had other inputs or parameters; then
    it is the next numbered folder below.  Inputs are the same while their files are.
    """
    files = [file for df in inputs for file in df.inputFiles()]
    state = [files_state(spark, files) if files else "", [df.schema.simpleString() for df in inputs], parameters]
    name = "_inputs-" + hashlib.sha1(json.dumps(state, sort_keys=True).encode()).hexdigest()[:20]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(run_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for attempt in count(1):
        folder = run_dir if attempt == 1 else f"{run_dir}/run-{attempt}"
        if files.exists(path(folder, name)):
            return folder
        if not files.globStatus(path(folder, "_inputs-*")):
            files.create(path(folder, name)).close()
            return folder


def completed(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where a restarted run finds or writes a stage: its folder, and whether it is complete.

    A half-written folder stays as it is; the stage then goes to the next numbered one.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    attempt, folder = 1, path
    while True:
        place = jvm.org.apache.hadoop.fs.Path(folder)
        files = place.getFileSystem(conf)
        if not files.exists(place):
            return folder, False
        if files.exists(jvm.org.apache.hadoop.fs.Path(place, "_SUCCESS")):
            return folder, True
        attempt += 1
        folder = f"{path}-{attempt}"


def resume(spark: SparkSession, make: Callable[[], DataFrame], path: str) -> DataFrame:
    """The stage stored by an earlier run of the same job, or what ``make`` gives, written and read back."""
    folder, done = completed(spark, path)
    return spark.read.parquet(folder) if done else materialize(make(), folder)


def write_once(write: Callable[[DataFrame, str], None], rows: DataFrame, path: str) -> None:
    """Write an output, unless an earlier run of the same job has finished it."""
    folder, done = completed(rows.sparkSession, path)
    if not done:
        write(rows, folder)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
