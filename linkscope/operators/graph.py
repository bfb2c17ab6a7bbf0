"""Link ranking: host link graph -> transition matrix -> power iteration -> labelled ranks.

The ranking is deliberately *undamped*: ``x'[d] = sum over matrix rows (d, s, w) of
w * x[s]`` for a fixed number of rounds, with no teleport, no normalisation and no
convergence test.  The start vector gives 1 (not 1/N) to every host that receives a
surviving link, and a host with no surviving out-link passes nothing on, so total rank
never grows.

Scale notes:

* Out-degrees are a partial (map-side combined) aggregate, so a directory host with a
  large share of all links costs one row per map task, not a hot reduce task.
* Sources above the out-degree limit are removed with an anti join against the small
  set of pruned sources.  That set is stored first, so Spark knows its size when it plans
  the join and drops their links while it scans, before any shuffle.  After pruning every source has at most ``limit``
  rows, so the join that attaches 1/out-degree has bounded keys.
* Links are sorted by source in partitions of about ``LINKS_PER_TASK`` rows, so a larger
  graph makes more tasks, not larger ones, whatever the session's shuffle setting.
* The matrix is hash-partitioned and sorted by ``src`` once and persisted.  Each round
  only the vector (one row per host) is shuffled to meet it (or broadcast, when adaptive
  execution measures it small enough); the products are summed with a partial aggregate
  on ``dst``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.session import work_dir
from linkscope.sources.stage import materialize

DEFAULT_MAX_OUT_DEGREE = 1000
DEFAULT_ROUNDS = 10
LINKS_PER_TASK = 1 << 21
PAIRS_AT_ONCE = 200_000_000


def out_degree(edges: DataFrame) -> DataFrame:
    """Rows per source (parallel links and self-links counted): src, out_degree."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Rows and distinct sources per destination: dst, in_degree, sources."""
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("dst").agg(F.sum("_n").alias("in_degree"),
                                       F.count(F.lit(1)).alias("sources"))


def pruned_sources(edges: DataFrame, max_out_degree: int = DEFAULT_MAX_OUT_DEGREE) -> DataFrame:
    """Sources with more than ``max_out_degree`` rows: src, out_degree."""
    return out_degree(edges).where(F.col("out_degree") > F.lit(max_out_degree))


def _stored_hubs(degrees: DataFrame, max_out_degree: int) -> DataFrame:
    """The sources above the limit as a table of known size: src."""
    hubs = degrees.where(F.col("out_degree") > F.lit(max_out_degree)).select("src")
    return materialize(hubs, work_dir(degrees.sparkSession, "hubs"))


def prune_hubs(edges: DataFrame, max_out_degree: int = DEFAULT_MAX_OUT_DEGREE) -> DataFrame:
    """Drop every row of sources above the limit; all other rows stay (repeats too)."""
    hubs = _stored_hubs(out_degree(edges), max_out_degree)
    return edges.join(hubs, "src", "left_anti").select("src", "dst")


def _tasks(links: int) -> int:
    """Number of tasks that keeps each at about ``LINKS_PER_TASK`` links."""
    return -(-links // LINKS_PER_TASK)


def transition_matrix(edges: DataFrame, max_out_degree: int = DEFAULT_MAX_OUT_DEGREE) -> DataFrame:
    """Sparse column-stochastic matrix: one row (dst, src, 1/out_degree(src)) per kept link.

    Hub rows are removed first (anti join with the small pruned set), so in the join
    with the degrees every source key has at most ``max_out_degree`` rows; when the
    degree table is small, adaptive execution broadcasts it and the links are never
    shuffled.
    """
    degrees = materialize(out_degree(edges), work_dir(edges.sparkSession, "degrees"))
    hubs = _stored_hubs(degrees, max_out_degree)
    kept = edges.join(hubs, "src", "left_anti")
    weights = degrees.where(F.col("out_degree") <= F.lit(max_out_degree))
    tasks = _tasks(weights.agg(F.sum("out_degree")).first()[0] or 0)
    if tasks > int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        kept, weights = kept.repartition(tasks, "src"), weights.repartition(tasks, "src")
    return kept.join(weights, "src", "inner").select(
        "dst", "src", (F.lit(1.0) / F.col("out_degree")).alias("weight"))


def initial_vector(matrix: DataFrame) -> DataFrame:
    """Value 1.0 for every distinct destination of the matrix: id, value."""
    return matrix.select(F.col("dst").alias("id")).distinct() \
        .withColumn("value", F.lit(1.0))


def sum_vector(vector: DataFrame) -> DataFrame:
    """Merge repeated ids of a sparse vector by summing their values."""
    return vector.groupBy("id").agg(F.sum("value").alias("value"))


def partial_products(matrix: DataFrame, vector: DataFrame, unique_ids: bool = False) -> DataFrame:
    """One product per matrix row: id = dst, value = weight * x[src] (0.0 if absent).

    Repeated ids of ``vector`` are summed first unless ``unique_ids`` says there are
    none.  Zero products are kept so every matrix destination appears in the row sums.
    """
    x = vector if unique_ids else sum_vector(vector)
    x = x.select(F.col("id").alias("_src"), F.col("value").alias("_x"))
    joined = matrix.join(x, matrix["src"] == x["_src"], "left")
    return joined.select(F.col("dst").alias("id"),
                         (F.col("weight") * F.coalesce(F.col("_x"), F.lit(0.0))).alias("value"))


def row_sum(products: DataFrame) -> DataFrame:
    """Sum of the products per destination: id, value."""
    return products.groupBy("id").agg(F.sum("value").alias("value"))


def multiply(matrix: DataFrame, vector: DataFrame, unique_ids: bool = False) -> DataFrame:
    """One sparse matrix-vector product (partial products, then row sums)."""
    return row_sum(partial_products(matrix, vector, unique_ids))


def _write_round(vector: DataFrame, path: str) -> DataFrame:
    spark = vector.sparkSession
    vector.write.mode("overwrite").parquet(path)
    return spark.read.schema("id BIGINT, value DOUBLE").parquet(path)


def round_path(rounds_dir: str, round_no: int) -> str:
    return f"{rounds_dir.rstrip('/')}/round={round_no}"


def _by_source(matrix: DataFrame, partitions: int | None = None) -> DataFrame:
    """The matrix partitioned and sorted by source.

    An explicit repartition is kept as it is by adaptive execution, so it is sized to the
    matrix, with one partition per core at least, rather than to the shuffle setting.
    """
    n = partitions or max(1, matrix.sparkSession.sparkContext.defaultParallelism, _tasks(matrix.count()))
    return matrix.select("dst", "src", "weight").repartition(n, "src").sortWithinPartitions("src")


def power_iteration(matrix: DataFrame, vector: DataFrame, rounds: int = DEFAULT_ROUNDS,
                    rounds_dir: str | None = None, start_round: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """Apply the matrix ``rounds - start_round`` times to ``vector``.

    Repeated ids of the input vector are summed first.  With ``rounds_dir`` every
    round's vector is written to ``<rounds_dir>/round=<k>`` and read back, which keeps
    the plan of each round small (lineage is cut) and lets a stopped run resume from the
    last written round.  Without it each round is checkpointed to the session's
    checkpoint folder.
    """
    # Partitioned and sorted by src once: every round's join then reads the cached
    # matrix as it is (no exchange, no sort) and only the vector moves.
    m = _by_source(matrix, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        x = sum_vector(vector)
        for r in range(start_round + 1, rounds + 1):
            x = multiply(m, x, unique_ids=True)
            if rounds_dir:
                x = _write_round(x, round_path(rounds_dir, r))
            else:
                x = x.checkpoint(eager=True)
        return x
    finally:
        m.unpersist()


def changed_ranks(matrix: DataFrame, merged: DataFrame, added: DataFrame, max_out_degree: int,
                  round_vector: Callable[[int], DataFrame], rounds: int, tolerance: float) -> DataFrame:
    """How much new links change the vector of a finished power iteration: id, change, linked.

    ``matrix`` and ``round_vector`` (the vector after each round) belong to the finished run,
    ``merged`` are all links, ``added`` the new ones among them.  ``linked`` says, for ids whose
    links changed, whether the new matrix still gives them a rank.

    New links change the columns of their sources only.  With these differences D, the change
    after a round is ``matrix * change + D * (change + vector)``, so a round costs what the
    changed hosts link to.  Changes of at most ``tolerance`` are dropped.
    """
    spark = matrix.sparkSession
    work = work_dir(spark, "changed-ranks")
    sources = materialize(added.select("src").distinct(), f"{work}/sources")
    own = merged.join(sources, "src", "left_semi")
    kept = out_degree(own).where(F.col("out_degree") <= max_out_degree)
    new = own.join(kept, "src").select("dst", "src", (1 / F.col("out_degree")).alias("weight"), F.lit(1).alias("links"))
    old = matrix.join(sources, "src", "left_semi").select("dst", "src", (-F.col("weight")).alias("weight"), F.lit(-1).alias("links"))
    changed = materialize(new.unionByName(old).groupBy("dst", "src").agg(
        F.sum("weight").alias("weight"), F.sum("links").alias("links")), f"{work}/columns")
    # Ids enter or leave the start vector with their first or last link.
    before = matrix.join(changed.select("dst").distinct(), "dst", "left_semi").groupBy("dst").agg(F.count(F.lit(1)).alias("had"))
    ids = materialize(changed.groupBy("dst").agg(F.sum("links").alias("more")).join(before, "dst", "left").select(
        F.col("dst").alias("id"), F.col("had").isNotNull().alias("was"),
        (F.coalesce("had", F.lit(0)) + F.col("more") > 0).alias("linked")), f"{work}/ids")
    change = ids.select("id", (F.col("linked").cast("double") - F.col("was").cast("double")).alias("value")).where("value != 0")
    # Both matrices meet a vector in every round, so they are dealt out and sorted only once.
    matrix, changed = (_by_source(m).persist(StorageLevel.MEMORY_AND_DISK) for m in (matrix, changed))
    try:
        for k in range(rounds):
            passed = partial_products_of(matrix, change).unionByName(
                partial_products_of(changed, sum_vector(change.unionByName(round_vector(k)))))
            change = materialize(row_sum(passed).where(F.abs("value") > (tolerance if k < rounds - 1 else 0)), f"{work}/round={k + 1}")
    finally:
        matrix.unpersist()
        changed.unpersist()
    return change.withColumnRenamed("value", "change").join(ids.select("id", "linked"), "id", "full_outer")


def partial_products_of(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Products of the matrix rows whose source is in the vector: id, value."""
    return matrix.join(vector.withColumnRenamed("id", "src"), "src").select(
        F.col("dst").alias("id"), (F.col("weight") * F.col("value")).alias("value"))


def related_hosts(edges: DataFrame, k: int = 10, max_out_degree: int = DEFAULT_MAX_OUT_DEGREE) -> DataFrame:
    """The ``k`` hosts most similar to every linked host, by the hosts that link to both:
    id, position, related_id, shared, similarity.

    Similarity is the share of common linkers among all that link to at least one of the two;
    ties go to the smaller related id.  Sources above the out-degree limit are left out, so one
    linker adds at most ``max_out_degree`` squared pairs.  Pairs are counted where they arise
    and the best of each part are kept before a host's pairs meet, so a popular host is never
    gathered.  Hosts take turns, about ``PAIRS_AT_ONCE`` pairs each, so that the disk holds the
    pairs of one turn and not those of the whole graph.
    """
    spark = edges.sparkSession
    work = work_dir(spark, "related")
    links = materialize(prune_hubs(edges, max_out_degree).distinct(), f"{work}/links")
    linkers = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    total, pairs = out_degree(links).agg(F.sum("out_degree"), F.sum(F.col("out_degree") * (F.col("out_degree") - 1))).first()
    turns = max(1, -(-(pairs or 0) // PAIRS_AT_ONCE))
    tasks = max(spark.sparkContext.defaultParallelism, _tasks(total or 0))
    links = links.join(linkers, "dst").repartition(tasks, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    one, other = (links.select("src", F.col("dst").alias(name), F.col("n").alias(f"{name}_n"))
                  for name in ("id", "related_id"))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "related_id")
    try:
        for turn in range(turns):
            one.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).join(other, "src").where("id != related_id") \
                .groupBy("id", "related_id", "id_n", "related_id_n").agg(F.count(F.lit(1)).alias("shared")) \
                .withColumn("similarity", F.col("shared") / (F.col("id_n") + F.col("related_id_n") - F.col("shared"))) \
                .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k) \
                .select("id", "position", "related_id", "shared", "similarity").write.parquet(f"{work}/best/turn={turn}")
            spark.sparkContext._jvm.System.gc()  # Spark deletes shuffle files once their data frame is collected
    finally:
        links.unpersist()
    return spark.read.schema("id BIGINT, position INT, related_id BIGINT, shared BIGINT, similarity DOUBLE, turn INT") \
        .parquet(f"{work}/best").drop("turn")


def dedupe_labels(hosts: DataFrame) -> DataFrame:
    """One label per host id: the greatest host string in code-point order."""
    return hosts.groupBy("id").agg(F.max("host").alias("host"))


def label_ranks(vector: DataFrame, labels: DataFrame) -> DataFrame:
    """Outer join of ranks and labels on id: rank (NULL if none), url (NULL if none).

    ``vector`` must have one row per id (the power iteration's output has) and
    ``labels`` one label per id (see ``dedupe_labels``).
    """
    joined = vector.join(labels, "id", "full_outer")
    return joined.select(F.col("value").alias("rank"), F.col("host").alias("url"))


def drop_unranked(ranked: DataFrame) -> DataFrame:
    """Keep rows with a rank and a non-empty label."""
    return ranked.where(F.col("rank").isNotNull() & F.col("url").isNotNull()
                        & (F.col("url") != ""))


def sort_ranks(ranked: DataFrame) -> DataFrame:
    """Lowest rank first; ties by url in code-point order."""
    return ranked.orderBy(F.col("rank").asc(), F.col("url").asc())


def top_ranked(ranked: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks, best first, with their position from 1."""
    order = Window.orderBy(F.col("rank").desc(), F.col("url").asc())
    top = ranked.orderBy(F.col("rank").desc(), F.col("url").asc()).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("position"), "rank", "url")
